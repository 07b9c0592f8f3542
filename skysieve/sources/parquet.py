"""Parquet datasets that other tools can read."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skysieve.session import scratch_folder, setting
from skysieve.sources.folders import check_overwritable


def write_files(
    rows: DataFrame,
    path: str,
    mode: str = "error",
    partition_by: Sequence[str] = (),
    file_rows: int | None = None,
) -> None:
    """Write Parquet with microsecond timestamps and, if set, at most ``file_rows`` rows per file.

    Spark's default timestamp type, INT96, is deprecated and lacks statistics for row group pruning.
    """
    writer = (
        rows.write.option("maxRecordsPerFile", file_rows) if file_rows else rows.write
    )
    with setting(
        rows.sparkSession, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    ):
        writer.mode(mode).partitionBy(*partition_by).parquet(str(path))


def write_parquet(rows: DataFrame, path: str) -> int:
    """Overwrite the dataset at ``path`` and return the row count from its Parquet metadata."""
    check_overwritable(rows.sparkSession, path)
    write_files(rows, path, mode="overwrite")
    return _read_back(rows, path).count()


def saved(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet in a new directory on shared storage and read it back.

    Unlike a checkpoint, the copy is columnar, so downstream reads benefit from column pruning.
    """
    path = path or scratch_folder(rows.sparkSession, "saved")
    write_files(rows, path)
    return _read_back(rows, path)


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    return rows.sparkSession.read.schema(rows.schema).parquet(str(path))
