"""Basic file operations for any file system that Spark can read."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from skysieve.session import scratch_folder


class Folder:
    """A directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self.path = self._path_type(str(path))
        self.file_system = self.path.getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self.file_system.mkdirs(self.path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names matching a glob, or an empty list if the directory is missing."""
        return [status.getPath().getName() for status in self._matching(pattern)]

    def count(self, pattern: str) -> int:
        """Count the entries matching a glob without fetching them from the JVM."""
        return len(self._matching(pattern))

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self.file_system.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self.file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_path = self._child(f".{uuid.uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self.file_system.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.file_system.exists(target_path) or not self.file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"another writer has already created {target_path}")

    def _child(self, name: str):
        return self._path_type(self.path, name)

    def _matching(self, pattern: str):
        return self.file_system.globStatus(self._child(pattern)) or []


def check_overwritable(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` holds anything but previous Spark output, to guard against path typos."""
    folder = Folder(spark, path)
    if folder.file_system.isFile(folder.path):
        raise FileExistsError(f"{path} is a file, but output is written as a folder")
    if folder.count("[!_.]*") > folder.count("part-*"):
        raise FileExistsError(f"{path} holds files that are not earlier output")


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory on shared storage and delete it on exit."""
    path = scratch_folder(spark, "temporary")
    folder = Folder(spark, path)
    folder.create()
    try:
        yield path
    finally:
        folder.file_system.delete(folder.path, True)
