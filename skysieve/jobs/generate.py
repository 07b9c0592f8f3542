"""Generate a JSON Lines feed of any size with injected faults, for load and data quality tests."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from skysieve.functions.times import MICROS_PER_SECOND
from skysieve.operators.synthetic import (
    validate_satellite_count,
    default_start,
    inject_anomalies,
    inject_corruption,
    retransmission_plan,
    with_clean_record,
)
from skysieve.sources.jsonl import write_lines


def generate_feed_lines(
    spark: SparkSession,
    satellites: int = 3,
    records: int = 1_000,
    seed: int = 42,
    *,
    anomaly_rate: float = 0.03,
    corruption_rate: float = 0.01,
    retransmission_rate: float = 0.01,
    start: datetime | None = None,
    step_seconds: float | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Generate feed lines in row order, each labelled with its injected faults.

    Each record is a deterministic function of its row index, so a retransmission is regenerated
    from the original's index without a shuffle.

    Only lines with an injected fault are invalid. To guarantee this, no timestamp exceeds
    ``as_of`` (default: now): the default 60-second step is reduced as needed, and an explicit
    ``step_seconds`` that is too large raises ValueError.
    """
    validate_satellite_count(satellites)
    start = start or default_start(seed)
    num_steps = max(1, (records - 1) // satellites)
    step_seconds = _resolve_step_seconds(
        start, as_of or datetime.now(UTC), num_steps, step_seconds
    )
    plan_df = retransmission_plan(spark, records, retransmission_rate, seed)
    clean_df = with_clean_record(
        plan_df, "original", satellites, seed, start, step_seconds
    )
    lines_df = inject_corruption(
        inject_anomalies(clean_df, anomaly_rate, seed), corruption_rate, seed
    )
    return lines_df.select("row_index", "raw", "is_copy", "injected_metric", "fault")


def generate_feed(
    spark: SparkSession,
    output_path: str,
    satellites: int = 3,
    records: int = 1_000,
    seed: int = 42,
    **feed_options,
) -> int:
    """Overwrite ``output_path`` with the output of `generate_feed_lines`; return the line count.

    Reading the output files in filename order yields the lines in row order.
    """
    return write_lines(
        generate_feed_lines(spark, satellites, records, seed, **feed_options),
        output_path,
    )


def _resolve_step_seconds(
    start: datetime, end: datetime, num_steps: int, requested_step: float | None
) -> float:
    if start.utcoffset() is None or end.utcoffset() is None:
        raise ValueError("the start and the end of a feed need a time zone")
    max_step = (end - start) // timedelta(microseconds=num_steps) / MICROS_PER_SECOND
    step = min(60.0, max_step) if requested_step is None else requested_step
    if not 1 / MICROS_PER_SECOND <= step <= max_step:
        raise ValueError(
            f"{num_steps} steps of {step} seconds from {start} do not end by {end}"
        )
    return step
