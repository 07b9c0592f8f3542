"""Sessionization and run detection (gaps and islands) for runs of any length."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skysieve.functions.times import seconds_between
from skysieve.primitives.blocks import time_block
from skysieve.primitives.shaping import stack_rows


def sessionize_spans(
    spans: DataFrame, keys: Sequence[str], is_gap_allowed: Callable[[Column], Column]
) -> DataFrame:
    """Add a session number, ``chain``, to each span from ``started_at`` to ``ended_at``.

    Spans may overlap. A span continues a session if ``is_gap_allowed`` holds for the seconds
    since that session's end. All spans of a key share one window partition, so first aggregate
    records to one span per time slot: the partition size is then bounded by the time range,
    regardless of the reporting rate.
    """
    window = Window.partitionBy(*keys).orderBy("started_at")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = F.coalesce(
        is_gap_allowed(seconds_between(previous_end, "started_at")), F.lit(False)
    )
    return (
        spans.withColumn("_opens", ~continues_session)
        .withColumn("chain", F.count_if("_opens").over(window))
        .drop("_opens")
    )


def find_constant_runs(
    records: DataFrame,
    columns: Sequence[str],
    *,
    max_gap_seconds: float = float("inf"),
    min_records: int = 1,
) -> DataFrame:
    """Find the maximal runs of consecutive records with the same value, for each of ``columns``.

    A gap of more than ``max_gap_seconds`` also ends a run. Returns satellite_id, series (the
    column name), value, started_at, ended_at, records, and previous_value and next_start from
    the adjacent runs. Runs are first found within each time block; only the first and last run
    of a block are then compared with those of other blocks.
    """
    block_runs = _runs_within_blocks(
        records, columns, max_gap_seconds, keep_lone=min_records <= 1
    )
    at_block_boundary = F.isnull("previous_value") | F.isnull("next_start")
    has_min_records = F.col("records") >= min_records
    partition_keys = ["satellite_id", "series", "_inner_block"]
    window = Window.partitionBy(*partition_keys).orderBy("started_at")
    continues_run = (
        F.isnull("previous_value")
        & F.col("value").eqNullSafe(F.lag("value").over(window))
        & (
            seconds_between(F.lag("ended_at").over(window), "started_at")
            <= max_gap_seconds
        )
    )
    return (
        block_runs.filter(at_block_boundary | has_min_records)
        .withColumn("_inner_block", F.when(~at_block_boundary, F.col("_block")))
        .withColumns(
            {
                "_opens": ~continues_run,
                "previous_value": F.coalesce(
                    "previous_value", F.lag("value").over(window)
                ),
                "next_start": F.coalesce(
                    "next_start", F.lead("started_at").over(window)
                ),
            }
        )
        .withColumn("_run", F.count_if("_opens").over(window))
        .groupBy(*partition_keys, "_run")
        .agg(
            F.min_by("value", "started_at").alias("value"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("records").alias("records"),
            F.min_by("previous_value", "started_at").alias("previous_value"),
            F.max_by("next_start", "started_at").alias("next_start"),
        )
        .filter(has_min_records)
        .drop("_inner_block", "_run")
    )


def _runs_within_blocks(
    records: DataFrame, columns: Sequence[str], max_gap_seconds: float, keep_lone: bool
) -> DataFrame:
    """Find the runs within each block; previous_value and next_start are null at its boundaries.

    Records are shuffled in wide format, and only those that start or end a run are unpivoted.
    """
    block_window = Window.partitionBy("satellite_id", "_block").orderBy("timestamp")
    record = F.struct("timestamp", *columns)
    with_neighbours = records.withColumn("_block", time_block(records)).withColumns(
        {
            "_position": F.row_number().over(block_window),
            "_before": F.lag(record).over(block_window),
            "_after": F.lead(record).over(block_window),
        }
    )
    previous_within_gap = (
        seconds_between("_before.timestamp", "timestamp") <= max_gap_seconds
    )
    next_within_gap = (
        seconds_between("timestamp", "_after.timestamp") <= max_gap_seconds
    )
    at_block_boundary = F.isnull("_before") | F.isnull("_after")

    def build_boundary_fields(name: str) -> dict[str, Column | str]:
        value = F.col(name)
        previous_value = F.col(f"_before.{name}")
        next_value = F.col(f"_after.{name}")
        starts_run = ~(value.eqNullSafe(previous_value) & previous_within_gap)
        ends_run = ~(value.eqNullSafe(next_value) & next_within_gap)
        return {
            "series": name,
            "value": value,
            "previous_value": previous_value,
            "opens": starts_run,
            "closes": ends_run,
            "matters": F.when(
                at_block_boundary | keep_lone, starts_run | ends_run
            ).otherwise(starts_run != ends_run),
        }

    boundary_fields = [build_boundary_fields(name) for name in columns]
    next_start = F.col("_after.timestamp").alias("next_start")
    run_boundaries = (
        with_neighbours.filter(
            reduce(or_, (fields["matters"] for fields in boundary_fields))
        )
        .select(
            "satellite_id",
            "_block",
            "timestamp",
            "_position",
            next_start,
            stack_rows(boundary_fields),
        )
        .filter("matters")
    )
    series_window = Window.partitionBy("satellite_id", "_block", "series").orderBy(
        "timestamp"
    )
    current_row = F.struct("timestamp", "_position", "next_start")
    run_end = F.when(F.col("closes"), current_row).otherwise(
        F.lead(current_row).over(series_window)
    )
    return (
        run_boundaries.withColumn("_end", run_end)
        .filter("opens")
        .select(
            "satellite_id",
            "_block",
            "series",
            "value",
            F.col("timestamp").alias("started_at"),
            F.col("_end.timestamp").alias("ended_at"),
            (F.col("_end._position") - F.col("_position") + 1).alias("records"),
            "previous_value",
            "_end.next_start",
        )
    )
