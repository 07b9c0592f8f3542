"""Lag and lead lookups over each satellite's records, partitioned by time block.

Records must be unique per satellite and timestamp. Results never depend on the block width.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skysieve.functions.times import (
    SECONDS_PER_HOUR,
    period_index,
    seconds_between,
    add_seconds,
)
from skysieve.primitives.running import with_running_aggregate
from skysieve.session import BLOCK_SECONDS, get_tuning_setting

RECORDS_PER_BLOCK = 5_000_000

# Approximate size of a record in Parquet, since Spark bases its size estimates on file sizes.
_STORED_RECORD_BYTES = 32


@dataclass(frozen=True)
class BlockWidths:
    """Time block widths in seconds.

    ``usual`` is the default; ``narrower`` maps each smaller width to the satellites that use it.
    """

    usual: int
    narrower: Mapping[int, Sequence[str]] = field(default_factory=dict)

    @property
    def least(self) -> int:
        """The minimum width across all satellites."""
        return min([self.usual, *self.narrower])

    def column(self, transform: Callable[[int], int] = int) -> Column:
        """Return the block width for each row's satellite, with ``transform`` applied."""
        overrides = [
            F.when(F.col("satellite_id").isin(*satellites), transform(width))
            for width, satellites in self.narrower.items()
        ]
        return F.coalesce(*overrides, F.lit(transform(self.usual))).cast("long")


def compute_block_widths(
    rows: DataFrame, time_col: str = "timestamp", records_per_block: int | None = None
) -> BlockWidths:
    """Choose each satellite's block width: an hour, or less if that could hold too many records.

    The width is based on the satellite's peak records per minute, which requires scanning two
    columns. The scan is skipped if the session sets `BLOCK_SECONDS`, or if Spark estimates that
    ``rows`` fits in one block. Widths in the same power-of-two range share their minimum.
    """
    max_records = records_per_block or RECORDS_PER_BLOCK
    if width := get_tuning_setting(rows.sparkSession, BLOCK_SECONDS):
        return BlockWidths(width)
    if _estimate_size_bytes(rows) <= max_records * _STORED_RECORD_BYTES:
        return BlockWidths(SECONDS_PER_HOUR)
    minute_counts = rows.groupBy("satellite_id", period_index(time_col, 60)).count()
    max_width = F.greatest(F.floor(60 * max_records / F.max("count")), F.lit(1)).alias(
        "width"
    )
    hot_satellites = (
        minute_counts.groupBy("satellite_id")
        .agg(max_width)
        .filter(F.col("width") < SECONDS_PER_HOUR)
    )
    width_buckets = hot_satellites.groupBy(F.floor(F.log2("width")))
    groups = width_buckets.agg(F.min("width"), F.collect_list("satellite_id")).collect()
    return BlockWidths(
        SECONDS_PER_HOUR, {width: satellites for _, width, satellites in groups}
    )


def time_block(rows: DataFrame, time_col: str = "timestamp") -> Column:
    """Return the block index of ``time_col``, using the block width of the row's satellite."""
    return period_index(time_col, compute_block_widths(rows, time_col).column())


def with_previous(
    records: DataFrame, fields: Sequence[str], max_gap_seconds: int
) -> DataFrame:
    """Add ``previous``, a struct of the previous record's timestamp and ``fields``.

    It is null if there is no earlier record within ``max_gap_seconds``.
    """
    return _with_nearest(
        records,
        "previous",
        F.struct("timestamp", *fields),
        max_gap_seconds,
        later=False,
    )


def with_next(
    records: DataFrame, fields: Sequence[str], max_gap_seconds: int
) -> DataFrame:
    """Add ``next``, a struct of the next record's timestamp and ``fields``.

    It is null if there is no later record within ``max_gap_seconds``.
    """
    return _with_nearest(
        records, "next", F.struct("timestamp", *fields), max_gap_seconds, later=True
    )


def with_next_time(
    records: DataFrame, output_col: str, condition: Column, max_gap_seconds: int
) -> DataFrame:
    """Add the timestamp of the next record that matches ``condition``.

    It is null if there is no such record within ``max_gap_seconds``.
    """
    nearest = _with_nearest(
        records,
        output_col,
        F.when(condition, F.struct("timestamp")),
        max_gap_seconds,
        later=True,
    )
    return nearest.withColumn(output_col, F.col(output_col)["timestamp"])


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _with_nearest(
    records: DataFrame,
    output_col: str,
    candidate: Column,
    max_gap_seconds: int,
    later: bool,
) -> DataFrame:
    """Add the nearest preceding non-null ``candidate``, or the nearest following if ``later``.

    ``candidate`` must be a struct whose first field is the timestamp.
    """
    candidates = records.withColumn("offer", candidate)
    widths = compute_block_widths(records)
    if widths.least >= max_gap_seconds:
        nearest = _nearest_by_block_overlap(
            candidates, widths.column(), max_gap_seconds, later
        )
    else:
        nearest = _nearest_by_block_carry(candidates, widths.column(), later)
    is_within_gap = (
        F.abs(seconds_between("timestamp", "offer_so_far.timestamp")) <= max_gap_seconds
    )
    return nearest.select(
        *records.columns, F.when(is_within_gap, F.col("offer_so_far")).alias(output_col)
    )


def _nearest_by_block_overlap(
    records: DataFrame, width: Column, max_gap_seconds: int, later: bool
) -> DataFrame:
    """Replicate records near a boundary into the adjacent block, using one scan and one shuffle."""
    current_block = period_index("timestamp", width)
    overlap_block = period_index(
        add_seconds("timestamp", -max_gap_seconds if later else max_gap_seconds), width
    )
    preceding_window = (
        Window.partitionBy("satellite_id", "_block")
        .orderBy(F.desc("timestamp") if later else "timestamp")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        records.withColumn(
            "_block", F.explode(F.sequence(current_block, overlap_block))
        )
        .withColumn(
            "offer_so_far", F.last("offer", ignorenulls=True).over(preceding_window)
        )
        .filter(F.col("_block") == current_block)
    )


def _nearest_by_block_carry(
    records: DataFrame, width: Column, later: bool
) -> DataFrame:
    """Carry one candidate across blocks, for when overlap would replicate records many times."""
    return with_running_aggregate(
        records,
        F.min if later else F.max,
        ["offer"],
        keys=["satellite_id"],
        order=["timestamp"],
        bucket=period_index("timestamp", width),
        backwards=later,
        inclusive=False,
    )
