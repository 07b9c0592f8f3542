"""Read input files while ensuring that none are silently skipped.

Spark treats paths as globs, skips names that begin with "_" or ".", and infers compression from
the extension. A file with any name can be delivered as a directory of parts; see `parts_folder`.
"""

import re
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skysieve.session import setting
from skysieve.sources.folders import Folder

PARTS_PREFIX = "parts-of-"

# Marker, metadata, checksum and in-progress files that are safe to skip.
_IGNORED_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|.*\.(crc|draft|tmp|_COPYING_)"
)

_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "lineSep": "\n",
    # By default, a stream ignores files modified more than a week before the newest file.
    "maxFileAge": "36500d",
    # Hadoop cannot build the checksum file path for a local file name containing a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def parts_folder(name: str) -> str:
    """Return the name of the directory whose parts, in name order, form the file ``name``."""
    return PARTS_PREFIX + quote(name, safe="").replace("._", ".%5F")


def open_text(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Read a file or directory as text split only on line feeds, falling back to a glob match.

    Raises `FileNotFoundError` if nothing matches, and `ValueError` with the offending path if
    Spark would skip a file.
    """
    folder = Folder(spark, path)
    is_literal = folder.file_system.exists(folder.path)
    pattern = (
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path)) if is_literal else str(path)
    )
    reader = (spark.readStream if streaming else spark.read).options(**_READ_OPTIONS)
    try:
        with many_files_per_task(spark):
            text_df = reader.text(pattern)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"there is no telemetry at {path}") from None
        raise
    check_no_skipped_files(spark, path)
    return text_df


@contextmanager
def many_files_per_task(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune Spark for many small files, without overriding explicit settings.

    By default, Spark starts one listing task per path, up to 10,000, and adds a 4 MB open cost to
    each file. The resulting tasks are so small that much of their time is startup overhead.
    """
    parallelism = spark.sparkContext.defaultParallelism
    small_file_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
        "spark.sql.files.openCostInBytes": "256k",
    }
    with ExitStack() as stack:
        for key, value in small_file_conf.items():
            stack.enter_context(setting(spark, key, spark.conf.get(key, None) or value))
        yield


def check_no_skipped_files(spark: SparkSession, path: str) -> None:
    """Raise `ValueError` if Spark would skip anything other than metadata or temporary files."""
    folder = Folder(spark, path)
    fs, root_path = folder.file_system, folder.path
    for root in (
        [fs.getFileStatus(root_path)]
        if fs.exists(root_path)
        else fs.globStatus(root_path) or []
    ):
        for skipped in _find_hidden_paths(spark, fs, root):
            if not _IGNORED_FILE_PATTERN.fullmatch(skipped.getName()):
                hint = (
                    f"rename it, or deliver it as {parts_folder(skipped.getName())}/0"
                )
                raise ValueError(f"Spark would skip {skipped}; {hint}")


def delivered_path(file_path: Column) -> Column:
    """Return the file's path, or the path of its parts directory if it is in one."""
    return F.regexp_replace(file_path, rf"(/{PARTS_PREFIX}[^/]*)/[^/]*\z", "$1")


def delivered_name(file_path: Column) -> Column:
    """Return the original source file name for a file URI."""

    def url_decode(name: Column) -> Column:
        decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
        return F.when(name.contains("%"), decoded).otherwise(name)

    path_suffix = F.substring_index(file_path, "/", -2)
    encoded_name = F.substr(
        F.substring_index(path_suffix, "/", 1), F.lit(len(PARTS_PREFIX) + 1)
    )
    file_name = url_decode(F.substring_index(file_path, "/", -1))
    return F.when(
        path_suffix.startswith(PARTS_PREFIX), url_decode(url_decode(encoded_name))
    ).otherwise(file_name)


def _find_hidden_paths(spark: SparkSession, fs, status) -> Iterator:
    """Recursively yield hidden paths. All other files are filtered out inside the JVM."""
    path = status.getPath()
    if not status.isDirectory():
        yield from [path] if path.getName()[0] in "_." else []
        return
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter
    yield from (
        hidden.getPath() for hidden in fs.listStatus(path, glob_filter("[_.]*"))
    )
    if fs.getContentSummary(path).getDirectoryCount() > 1:
        for child in _exclude_files(spark, fs.listStatus(path, glob_filter("[!_.]*"))):
            yield from _find_hidden_paths(spark, fs, child)


def _exclude_files(spark: SparkSession, statuses) -> Iterable:
    """Run ``removeIf(FileStatus::isFile)`` in the JVM to avoid a Py4J round trip per entry."""
    java = spark._jvm.java
    new_array = spark.sparkContext._gateway.new_array
    status_class = spark._jvm.org.apache.hadoop.fs.FileStatus._java_lang_class
    invoke = java.lang.invoke
    method = status_class.getMethod("isFile", new_array(java.lang.Class, 0))
    is_file = invoke.MethodHandleProxies.asInterfaceInstance(
        java.util.function.Predicate._java_lang_class,
        invoke.MethodHandles.publicLookup().unreflect(method),
    )
    # Py4J requires an array's type to match the parameter type exactly.
    objects = new_array(java.lang.Object, len(statuses))
    java.lang.System.arraycopy(statuses, 0, objects, 0, len(objects))
    remaining = java.util.ArrayList(java.util.Arrays.asList(objects))
    remaining.removeIf(is_file)
    return remaining
