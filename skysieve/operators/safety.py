"""Thermal alarms, safe mode precursors and safe mode response times."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skysieve.functions.thresholds import DEFAULT_THRESHOLDS, Thresholds
from skysieve.functions.times import MAX_GAP_SECONDS, period_index, seconds_between
from skysieve.operators.fleet import with_health_labels
from skysieve.primitives.blocks import time_block, with_next_time
from skysieve.primitives.joins import join_lookup
from skysieve.primitives.running import with_running_aggregate
from skysieve.primitives.trailing import (
    count_of,
    greatest_of,
    least_of,
    with_trailing_aggregates,
)
from skysieve.schema import EVENT_KEYS


def in_safe_mode() -> Column:
    """Return whether a record is in safe mode."""
    return F.col("operating_mode") == "SAFE"


def safe_mode_precursors(
    records: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    lookback_seconds: int = 900,
) -> DataFrame:
    """Aggregate the ``lookback_seconds`` before each transition into safe mode.

    A transition is a SAFE record whose previous record is in another mode and at most
    ``MAX_GAP_SECONDS`` earlier.
    """
    if lookback_seconds < MAX_GAP_SECONDS:
        raise ValueError(f"the lead-up must last at least {MAX_GAP_SECONDS} seconds")
    # Safe mode is rare, so shuffle only the periods that contain it and those just before them.
    period = period_index("timestamp", lookback_seconds)
    lookback_periods = F.explode(F.array(period - 1, period)).alias("period")
    candidates_df = join_lookup(
        records.withColumn("period", period),
        records.filter(in_safe_mode())
        .select("satellite_id", lookback_periods)
        .distinct(),
        ["satellite_id", "period"],
        "left_semi",
    )
    is_anomalous = thresholds.any_violated()
    lookback_aggs = {
        "records": count_of(F.lit(True)),
        **{
            rule.setting: (greatest_of if rule.sign > 0 else least_of)(
                F.col(rule.metric)
            )
            for rule in thresholds.rules
        },
        "anomalous_records": count_of(is_anomalous),
        "first_anomaly_at": least_of(F.when(is_anomalous, F.col("timestamp"))),
    }
    previous = greatest_of(F.struct("timestamp", "operating_mode"))
    return (
        with_trailing_aggregates(
            candidates_df, lookback_seconds, {"previous": previous, **lookback_aggs}
        )
        .filter(
            in_safe_mode()
            & (F.col("previous.operating_mode") != F.col("operating_mode"))
        )
        .filter(seconds_between("previous.timestamp", "timestamp") <= MAX_GAP_SECONDS)
        .select(
            "satellite_id",
            F.col("timestamp").alias("entered_at"),
            F.col("previous.operating_mode").alias("previous_mode"),
            *lookback_aggs,
        )
    )


def is_critical() -> Column:
    """Return whether a labelled record has a critical battery health or thermal status."""
    return (F.col("battery_health") == "CRITICAL") | (
        F.col("thermal_status") == "CRITICAL"
    )


def safe_mode_responses(records: DataFrame, within_seconds: int = 900) -> DataFrame:
    """Return critical non-SAFE records with the next SAFE time in ``within_seconds``, if any."""
    safe_or_critical_df = with_health_labels(records).filter(
        in_safe_mode() | is_critical()
    )
    return (
        with_next_time(safe_or_critical_df, "safe_at", in_safe_mode(), within_seconds)
        .filter(~in_safe_mode())
        .select(*EVENT_KEYS, "battery_health", "thermal_status", "safe_at")
        .withColumn("response_seconds", seconds_between("timestamp", "safe_at"))
    )


def thermal_alarms(
    records: DataFrame,
    raise_above: float = 85.0,
    clear_below: float = 75.0,
    weight: Column | int = 1,
) -> DataFrame:
    """Detect CPU temperature alarms with hysteresis.

    Records below ``clear_below`` split a series into segments with at most one alarm each, from
    the first record above ``raise_above`` to the record that ends the segment. This avoids
    sequential state tracking: records are aggregated per segment and time block, then per
    segment. Each row represents ``weight`` records.
    """
    if clear_below > raise_above:
        raise ValueError("an alarm must clear at a lower temperature than raises it")
    temperature = F.col("cpu_temperature")
    timestamp = F.col("timestamp")
    clear_time = F.when(temperature < clear_below, timestamp).alias("cool")
    block = time_block(records).alias("block")
    next_clear_df = with_running_aggregate(
        records.select(
            *EVENT_KEYS, temperature, clear_time, block, F.lit(weight).alias("weight")
        ),
        F.min,
        ["cool"],
        keys=["satellite_id"],
        order=["timestamp"],
        bucket=F.col("block"),
        backwards=True,
    )
    uncleared_df = next_clear_df.filter(F.isnull("cool")).withColumnRenamed(
        "cool_so_far", "cleared_at"
    )
    segment_keys = ["satellite_id", "cleared_at"]
    first_breach_time = F.min(F.when(temperature > raise_above, timestamp))
    block_stats_df = (
        uncleared_df.withColumn(
            "first_hot",
            first_breach_time.over(Window.partitionBy(*segment_keys, "block")),
        )
        .groupBy(*segment_keys, "block", "first_hot")
        .agg(
            F.min(timestamp).alias("started_at"),
            F.sum("weight").alias("records"),
            F.sum(F.when(timestamp >= F.col("first_hot"), F.col("weight"))).alias(
                "since_hot"
            ),
            F.max(temperature).alias("peak"),
        )
    )
    raised_earlier = F.col("started_at") > F.col("raised_at")
    alarm_record_count = F.when(raised_earlier, F.col("records")).otherwise(
        F.col("since_hot")
    )
    return (
        block_stats_df.withColumn(
            "raised_at", F.min("first_hot").over(Window.partitionBy(*segment_keys))
        )
        .filter(F.isnotnull("raised_at"))
        .groupBy("satellite_id", "raised_at", "cleared_at")
        .agg(
            F.sum(alarm_record_count).alias("records"),
            F.max("peak").alias("peak_temperature"),
        )
    )
