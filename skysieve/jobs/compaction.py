"""Compaction of small files from repeated loads into fewer files sorted by timestamp."""

from collections.abc import Collection
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skysieve.functions.times import utc_day
from skysieve.primitives.joins import join_lookup
from skysieve.primitives.shaping import create_small_table
from skysieve.sources.store import StoredTable

MAX_RECORDS_PER_FILE = 1_000_000

_SORT_COLUMNS = ["timestamp", "satellite_id"]


@dataclass(frozen=True)
class CompactionReport:
    """The rewritten day partitions, with counts of superseded folders deleted or left to expire."""

    days: list[str]
    freed_folders: int
    folders_to_expire: int


def compact_records(
    table: StoredTable,
    records_per_file: int = MAX_RECORDS_PER_FILE,
    cleanup: bool = True,
) -> CompactionReport:
    """Compact a table's fragmented day partitions without changing any records.

    A partition is compact if its files have non-overlapping (timestamp, satellite_id) ranges, none
    exceeds twice ``records_per_file``, and there are no more files than would be needed at half
    that target size. Files are replaced in one atomic commit, so an interrupted job can be rerun.

    After the commit, superseded folders are deleted if they were written through the same `Store`
    instance; `StoredTable.unused_folders` lists the rest. Disable ``cleanup`` while earlier
    versions are still being read.
    """
    snapshot = table.snapshot()
    metadata_key = f"compacted_to_{records_per_file}"
    compacted_folders = set(snapshot.notes.get(metadata_key, [])) & set(
        chain(*snapshot.folders.values())
    )
    changed_days = [
        day
        for day, folders in snapshot.folders.items()
        if not compacted_folders.issuperset(folders)
    ]
    counts_by_day = (
        _find_fragmented_days(table, changed_days, records_per_file)
        if changed_days
        else {}
    )
    if not counts_by_day:
        return CompactionReport([], 0, 0)

    repartitioned_df = _repartition_for_compaction(
        table, counts_by_day, records_per_file
    )
    staged = table.stage(
        repartitioned_df,
        rebalance=False,
        then_by=_SORT_COLUMNS[1:],
        file_rows=2 * records_per_file,
    )
    table.commit(
        staged,
        counts_by_day,
        {metadata_key: sorted(compacted_folders.union(*staged.folders.values()))},
    )
    superseded_folders = [
        folder for day in counts_by_day for folder in snapshot.folders[day]
    ]
    deleted_count = table.free_own_folders(superseded_folders) if cleanup else 0
    return CompactionReport(
        sorted(counts_by_day), deleted_count, len(superseded_folders) - deleted_count
    )


def with_data_file(df: DataFrame) -> DataFrame:
    """Add each row's file path as ``data_file``. ``df`` must come directly from a table read."""
    return df.withColumn("data_file", F.col("_metadata.file_path"))


def _find_fragmented_days(
    table: StoredTable, days: Collection[str], records_per_file: int
) -> dict[str, int]:
    """Return the record count of each day that needs compaction, reading only the key columns."""
    file_stats_df = _get_file_key_ranges(table.read(days))
    record_count = F.col("records")
    previous_max_key = F.lag("last").over(
        Window.partitionBy("day").orderBy("first", "last")
    )
    has_too_many_files = F.count("*") > F.ceil(
        2 * F.sum(record_count) / records_per_file
    )
    is_fragmented = (
        has_too_many_files
        | (F.max(record_count) > 2 * records_per_file)
        | F.bool_or("overlaps")
    )
    fragmented_df = (
        file_stats_df.withColumn("overlaps", F.col("first") < previous_max_key)
        .groupBy("day")
        .agg(F.sum(record_count).alias("total"), is_fragmented.alias("is_scattered"))
        .filter("is_scattered")
    )
    return dict(fragmented_df.select(F.col("day").cast("string"), "total").collect())


def _get_file_key_ranges(df: DataFrame) -> DataFrame:
    """Return each file's day, row count (``records``), and ``first`` and ``last`` sort keys.

    Taking the min of a key containing a string forces Spark to sort all rows; the min of a
    timestamp does not. So compute the timestamp bounds first, then compare full keys only for
    the rows at those bounds.
    """
    records_df = with_data_file(df)
    sort_key = F.struct(*_SORT_COLUMNS)
    timestamp = F.col("timestamp")
    time_ranges_df = records_df.groupBy("data_file").agg(
        F.count("*").alias("records"),
        F.min(timestamp).alias("start"),
        F.max(timestamp).alias("end"),
    )
    is_boundary = timestamp.isin(F.col("start"), F.col("end"))
    return (
        join_lookup(records_df, time_ranges_df, ["data_file"], where=is_boundary)
        .groupBy(utc_day(timestamp).alias("day"), "data_file", "records")
        .agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
    )


def _repartition_for_compaction(
    table: StoredTable, counts_by_day: dict[str, int], records_per_file: int
) -> DataFrame:
    """Use one partition per day that fits in a file; split larger days into file-sized ranges.

    Small days get explicit partition IDs, as hash collisions would make one task sort several days.
    """
    small_days = [
        day for day, count in counts_by_day.items() if count <= 2 * records_per_file
    ]
    large_days = counts_by_day.keys() - set(small_days)
    partition_ids_df = create_small_table(
        table.spark, list(enumerate(small_days)), "_task int, _day string"
    )
    small_days_df = (
        table.read(small_days)
        .join(
            F.broadcast(partition_ids_df),
            utc_day("timestamp") == F.col("_day").cast("date"),
            "left",
        )
        .repartitionById(max(len(small_days), 1), "_task")
        .drop(*partition_ids_df.columns)
    )
    if not large_days:
        return small_days_df
    num_files = sum(counts_by_day[day] for day in large_days) // records_per_file
    return small_days_df.unionByName(
        table.read(large_days).repartitionByRange(num_files, *_SORT_COLUMNS)
    )
