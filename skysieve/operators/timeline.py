"""Per-satellite timeline analysis: telemetry gaps, sessions, health states and operating modes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skysieve.functions.records import degraded_signal_count, latest
from skysieve.functions.thresholds import DEFAULT_THRESHOLDS, Thresholds
from skysieve.functions.times import (
    SECONDS_PER_DAY,
    MAX_GAP_SECONDS,
    MICROS_PER_SECOND,
    period_index,
    seconds_between,
    add_seconds,
)
from skysieve.operators.fleet import with_health_labels
from skysieve.primitives.blocks import with_next, with_previous
from skysieve.primitives.runs import find_constant_runs, sessionize_spans
from skysieve.schema import SENSOR_COLUMNS


def telemetry_gaps(
    records: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Find gaps longer than ``max_gap_seconds``, with the mode and signal strength before each.

    Such a gap cannot fit inside a time bucket of that length, so only the first and last record of
    each bucket are shuffled and compared.
    """
    buckets = records.groupBy(
        "satellite_id", period_index("timestamp", max_gap_seconds)
    ).agg(
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("gap_start"),
        latest("operating_mode").alias("mode_before"),
        latest("signal_strength_db").alias("signal_before"),
    )
    gap_end = F.lead("first").over(Window.partitionBy("satellite_id").orderBy("first"))
    duration = seconds_between("gap_start", "gap_end").alias("gap_seconds")
    return (
        buckets.withColumn("gap_end", gap_end)
        .select(
            "satellite_id",
            "gap_start",
            "gap_end",
            duration,
            "mode_before",
            "signal_before",
        )
        .filter(F.col("gap_seconds") > max_gap_seconds)
    )


def reporting_sessions(
    records: DataFrame,
    existing_sessions: DataFrame | None = None,
    gap_seconds: int = MAX_GAP_SECONDS,
) -> DataFrame:
    """Sessionize records, ending a session at a gap of ``gap_seconds`` or more.

    ``existing_sessions`` holds sessions built from other records. They are included in the result,
    extended and merged wherever the new records connect to them.
    """
    spans = (
        records.groupBy(
            "satellite_id", period_index("timestamp", gap_seconds).alias("slot")
        )
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            F.count("*").alias("records"),
            F.min("signal_strength_db").alias("min_signal_strength_db"),
            degraded_signal_count(),
        )
        .drop("slot")
    )
    if existing_sessions is not None:
        spans = spans.unionByName(existing_sessions)
    return (
        sessionize_spans(spans, ["satellite_id"], lambda gap: gap < gap_seconds)
        .groupBy("satellite_id", "chain")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("records").alias("records"),
            F.min("min_signal_strength_db").alias("min_signal_strength_db"),
            F.sum("degraded_signal_count").alias("degraded_signal_count"),
        )
        .drop("chain")
    )


def stuck_sensors(
    records: DataFrame, min_records: int = 5, min_seconds: int = 600
) -> DataFrame:
    """Find runs in which a sensor reports a constant value with no telemetry gap."""
    runs = find_constant_runs(
        records,
        SENSOR_COLUMNS,
        max_gap_seconds=MAX_GAP_SECONDS,
        min_records=min_records,
    )
    return (
        runs.filter(seconds_between("started_at", "ended_at") >= min_seconds)
        .withColumnRenamed("series", "metric")
        .select("satellite_id", "metric", "started_at", "ended_at", "value", "records")
    )


def health_history(records: DataFrame) -> DataFrame:
    """Collapse each subsystem's health labels into validity intervals; states persist across gaps."""
    subsystems = ["battery_health", "thermal_status", "signal_quality"]
    return find_constant_runs(with_health_labels(records), subsystems).select(
        "satellite_id",
        F.col("series").alias("subsystem"),
        F.col("started_at").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        F.col("value").alias("state"),
        F.col("previous_value").alias("previous_state"),
        "records",
    )


def mode_dwell(
    records: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Sum total and anomalous dwell time per satellite, UTC day and mode.

    A record's state is valid until the next record, capped at the maximum allowed gap.
    """
    valid_to = F.coalesce("next.timestamp", add_seconds("timestamp", MAX_GAP_SECONDS))
    inclusive_end = F.timestamp_micros(F.unix_micros(valid_to) - 1)
    days = F.sequence(
        period_index("timestamp", SECONDS_PER_DAY),
        period_index(inclusive_end, SECONDS_PER_DAY),
    )
    day_start = F.col("day_index") * SECONDS_PER_DAY * MICROS_PER_SECOND
    start = F.greatest(F.unix_micros("timestamp"), day_start)
    dwell_micros = (
        F.least(
            F.unix_micros(valid_to), day_start + SECONDS_PER_DAY * MICROS_PER_SECOND
        )
        - start
    )
    return (
        with_next(
            records.withColumn("anomalous", thresholds.any_violated()),
            [],
            MAX_GAP_SECONDS,
        )
        .withColumn("day_index", F.explode(days))
        .groupBy(
            "satellite_id",
            F.date_from_unix_date(F.col("day_index").cast("int")).alias("day"),
            "operating_mode",
        )
        .agg(
            (F.sum(dwell_micros) / MICROS_PER_SECOND).alias("mode_seconds"),
            (
                F.sum(dwell_micros * F.col("anomalous").cast("int")) / MICROS_PER_SECOND
            ).alias("anomalous_seconds"),
        )
    )


def mode_transitions(
    records: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count each satellite's observed mode transitions, and those that followed an anomaly.

    A transition across a gap is not counted, since other modes may have occurred in between.
    """
    flagged = records.withColumn("anomalous", thresholds.any_violated())
    from_mode = F.col("previous.operating_mode")
    to_mode = F.col("operating_mode")
    return (
        with_previous(flagged, ["operating_mode", "anomalous"], MAX_GAP_SECONDS)
        .filter(from_mode != to_mode)
        .groupBy("satellite_id", from_mode.alias("from_mode"), to_mode.alias("to_mode"))
        .agg(
            F.count("*").alias("transitions"),
            F.count_if("previous.anomalous").alias("after_anomaly"),
            F.max("timestamp").alias("last_at"),
        )
    )
