"""Read an explicit list of files as plain text, regardless of their names.

Spark's readers treat paths as globs, skip names that begin with "_" or ".", and infer compression
from the extension. Here, executors open each path through Arrow's file systems instead. Files are
split into byte ranges so that large ones are read in parallel, and the list stays a DataFrame.
"""

import io
import os
import re
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skysieve.session import checkpoint
from skysieve.sources.folders import Folder
from skysieve.sources.jsonl import split_on_carriage_returns, with_scan_order

Listing = str | os.PathLike | Iterable[str | os.PathLike] | DataFrame

RANGE_BYTES = 16 << 20
_RANGES_PER_TASK = 8

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 64 << 10


def find_files(spark: SparkSession, listing: Listing) -> DataFrame:
    """Return source_file, path and file_bytes for each file; file_bytes is null if it is missing.

    ``listing`` is one or more paths, each used as its own source_file, or a DataFrame of
    source_file and path. Entries are deduplicated by source_file, keeping the minimum path.
    """
    if not isinstance(listing, DataFrame):
        paths = [listing] if isinstance(listing, str | os.PathLike) else listing
        names = pa.array(map(str, paths), pa.string())
        listing = spark.createDataFrame(pa.table({"source_file": names, "path": names}))
    resolve_uri = _make_filesystem_resolver()

    def add_file_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            locations = map(resolve_uri, batch["uri"].to_pylist())
            file_infos = (fs.get_file_info(path) for fs, path in locations)
            sizes = pa.array(
                [info.size if info.is_file else None for info in file_infos], pa.int64()
            )
            yield batch.drop_columns("uri").append_column("file_bytes", sizes)

    repartitioned_df = listing.repartition(
        spark.sparkContext.defaultParallelism, "source_file"
    )
    deduped_df = repartitioned_df.groupBy("source_file").agg(
        F.min("path").alias("path")
    )
    schema = "source_file string, path string, file_bytes long"
    return checkpoint(
        deduped_df.withColumn("uri", _qualified_uri(spark)).mapInArrow(
            add_file_sizes, schema
        )
    )


def scan_files(files_df: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Scan the files returned by `find_files`, producing the same columns as `jsonl.scan_lines`.

    Each line belongs to the byte range in which it starts.
    """
    spark = files_df.sparkSession
    resolve_uri = _make_filesystem_resolver()

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            (fs, path), start = resolve_uri(split.pop("uri")), split["split_start"]
            end = min(start + range_bytes, split["file_bytes"])
            with io.BufferedReader(fs.open_input_file(path)) as stream:
                if start:
                    stream.seek(start - 1)
                    stream.readline()
                if stream.tell() >= end:
                    continue
                chunk = stream.read(end - 1 - stream.tell()) + stream.readline()
            lines = pa.array(chunk.removesuffix(b"\n").split(b"\n"), pa.binary())
            metadata = {
                name: pa.repeat(value, len(lines)) for name, value in split.items()
            }
            yield pa.record_batch(metadata | {"raw": lines})

    size = F.col("file_bytes")
    non_empty_df = files_df.filter(size > 0)
    cost_bytes = (
        non_empty_df.agg(F.sum(size + min(_FILE_OPEN_COST_BYTES, range_bytes))).first()[
            0
        ]
        or 0
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        cost_bytes // (range_bytes * _RANGES_PER_TASK),
    )
    split_starts = F.explode(F.sequence(F.lit(0), size - 1, F.lit(range_bytes))).alias(
        "split_start"
    )
    text_df = (
        non_empty_df.select(
            "source_file", split_starts, size, _qualified_uri(spark).alias("uri")
        )
        .repartition(num_partitions, "source_file", "split_start")
        .mapInArrow(
            read_splits,
            "source_file string, split_start long, file_bytes long, raw binary",
        )
        # URL-encode slashes so that no file is mistaken for a part of a multipart file.
        .withColumns(
            {
                "file_path": F.url_encode("source_file"),
                "raw": F.col("raw").cast("string"),
            }
        )
    )
    return with_scan_order(split_on_carriage_returns(text_df))


def _qualified_uri(spark: SparkSession) -> Column:
    """Qualify a path that has no scheme, as Spark would. A null path resolves to no file."""
    default_fs = Folder(spark, "/").file_system
    path = F.coalesce("path", F.lit(""))
    root = default_fs.getUri().toString()
    working_dir = default_fs.getWorkingDirectory().toString()
    prefix = (
        F.when(path.rlike(r"\A[a-zA-Z][\w+.-]*:/"), "")
        .when(path.startswith("/"), root.removesuffix("/"))
        .otherwise(f"{working_dir}/")
    )
    return F.concat(prefix, path)


def _make_filesystem_resolver() -> Callable[[str], tuple[FileSystem, str]]:
    """Return a resolver from URI to (file system, path) that caches connections per directory."""
    fs_cache = {}

    def resolve_uri(uri: str) -> tuple[FileSystem, str]:
        folder, _, name = re.sub(r"\As3[an]:", "s3:", uri).rpartition("/")
        if folder not in fs_cache:
            fs_cache[folder] = FileSystem.from_uri(quote(f"{folder}/", safe=":/@"))
        fs, path = fs_cache[folder]
        return fs, f"{path.removesuffix('/')}/{name}"

    return resolve_uri
