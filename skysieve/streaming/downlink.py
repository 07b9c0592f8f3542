"""Streaming jobs over the live downlink. Each maintains the table named in its docstring."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skysieve.functions.health import HEALTH_LABEL_COLUMNS
from skysieve.functions.records import degraded_signal_count
from skysieve.functions.thresholds import MONITORED_METRICS
from skysieve.functions.times import SECONDS_PER_HOUR, period_start, add_seconds
from skysieve.functions.validity import AsOf
from skysieve.operators.anomalies import threshold_anomalies
from skysieve.operators.fleet import with_health_labels
from skysieve.operators.safety import safe_mode_responses
from skysieve.sources.store import Store
from skysieve.streaming.alarms import update_alarms
from skysieve.streaming.batches import Batch, get_earliest_time, start_job, with_as_of
from skysieve.streaming.trusted import (
    TrustedBatch,
    is_late,
    is_valid_in_batch,
    start_deduplicated_stream,
)

_SLIDE_SECONDS = 900


def start_anomalies(
    packets: DataFrame, store: Store, as_of: AsOf = None, every: str | None = None
) -> StreamingQuery:
    """Append each micro-batch's threshold anomalies to the ``anomalies`` table."""
    table = store.table("anomalies", "timestamp")

    def process_batch(batch: TrustedBatch) -> None:
        batch.append(table, threshold_anomalies(batch.fresh, keep=["packet_id"]))

    return start_deduplicated_stream(
        packets, store, "anomalies", process_batch, as_of, every
    )


def start_window_health(
    packets: DataFrame, store: Store, as_of: AsOf = None, every: str | None = None
) -> StreamingQuery:
    """Maintain ``window_health``: per-satellite metrics in 1-hour windows sliding by 15 minutes.

    Late packets are excluded and appended to the ``late_packets`` table.
    """
    table = store.table("window_health", "window_start")
    count = F.col("telemetry_count")

    def merge_aggregates(partials_df: DataFrame) -> DataFrame:
        weighted_avg_voltage = F.sum(F.col("avg_battery_voltage") * count) / F.sum(
            count
        )
        return partials_df.groupBy("satellite_id", "window_start").agg(
            F.sum(count).alias("telemetry_count"),
            weighted_avg_voltage.alias("avg_battery_voltage"),
            F.max("max_cpu_temperature").alias("max_cpu_temperature"),
            F.sum("degraded_signal_count").alias("degraded_signal_count"),
        )

    def process_batch(batch: TrustedBatch) -> None:
        batch.append(
            store.table("late_packets", "received_at"), batch.fresh.filter(is_late())
        )
        # Pre-aggregate by 15-minute bucket so only the aggregates are expanded into four windows.
        buckets_df = (
            batch.fresh.filter(~is_late())
            .groupBy(
                "satellite_id",
                period_start("timestamp", _SLIDE_SECONDS).alias("quarter"),
            )
            .agg(
                F.count("*").alias("telemetry_count"),
                F.avg("battery_voltage").alias("avg_battery_voltage"),
                F.max("cpu_temperature").alias("max_cpu_temperature"),
                degraded_signal_count(),
            )
        )
        window = F.window(
            "quarter", f"{SECONDS_PER_HOUR} seconds", f"{_SLIDE_SECONDS} seconds"
        )
        batch.merge(
            table,
            buckets_df.withColumn("window_start", window.start).drop("quarter"),
            merge_aggregates,
        )

    return start_deduplicated_stream(
        packets, store, "window_health", process_batch, as_of, every
    )


def start_latest_status(
    packets: DataFrame, store: Store, as_of: AsOf = None, every: str | None = None
) -> StreamingQuery:
    """Maintain ``latest_status``: the latest valid observation for each satellite.

    Among duplicates, the earliest arrival is kept. Streaming state is one row per satellite, and
    only changed rows are upserted.
    """
    table = store.table("latest_status")
    state = F.struct(
        "timestamp",
        "packet_id",
        "operating_mode",
        "latitude",
        "longitude",
        *HEALTH_LABEL_COLUMNS,
    )
    precedence = F.struct(
        "timestamp", -F.unix_micros("received_at"), F.bitwise_not("packet_id")
    )

    def get_latest_per_satellite(df: DataFrame, order_by: Column | str) -> DataFrame:
        state_df = df.groupBy("satellite_id").agg(
            F.max_by(state, order_by).alias("state")
        )
        return state_df.select("satellite_id", "state.*")

    def upsert(batch: Batch) -> None:
        existing_df = table.read_like(batch.rows).withColumn("is_new", F.lit(False))
        combined_df = batch.rows.withColumn("is_new", F.lit(True)).unionByName(
            existing_df
        )
        table.replace(get_latest_per_satellite(combined_df, "is_new"), allow_empty=True)

    valid_df = with_as_of(packets, as_of).filter(is_valid_in_batch())
    latest_df = get_latest_per_satellite(with_health_labels(valid_df), precedence)
    return start_job(
        latest_df, store, "latest_status", upsert, every, output_mode="update"
    )


def start_quality_monitor(
    packets: DataFrame, store: Store, as_of: AsOf = None, every: str | None = None
) -> StreamingQuery:
    """Maintain ``station_quality``: data quality counts per station and UTC hour."""
    table = store.table("station_quality", "hour_start")
    group_keys = [
        "station_id",
        period_start("received_at", SECONDS_PER_HOUR).alias("hour_start"),
    ]

    def merge_aggregates(partials_df: DataFrame) -> DataFrame:
        count_columns = ["received", "valid", "invalid", "duplicates", "late"]
        return partials_df.groupBy("station_id", "hour_start").agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns)
        )

    def process_batch(batch: TrustedBatch) -> None:
        # Count every valid row as a duplicate, then subtract the first occurrences.
        valid_count = F.count_if(is_valid_in_batch())
        batch_counts_df = batch.rows.groupBy(*group_keys).agg(
            F.count("*").alias("received"),
            (F.count("*") - valid_count).alias("invalid"),
            valid_count.alias("duplicates"),
        )
        new_event_counts_df = batch.fresh.groupBy(*group_keys).agg(
            F.count("*").alias("valid"),
            (-F.count("*")).alias("duplicates"),
            F.count_if(is_late()).alias("late"),
        )
        batch.merge(
            table,
            batch_counts_df.unionByName(new_event_counts_df, allowMissingColumns=True),
            merge_aggregates,
        )

    return start_deduplicated_stream(
        packets, store, "station_quality", process_batch, as_of, every
    )


def start_thermal_alarms(
    packets: DataFrame, store: Store, as_of: AsOf = None, every: str | None = None
) -> StreamingQuery:
    """Maintain ``thermal_alarms`` from valid, deduplicated, on-time packets in event-time order.

    Each batch reprocesses only the hours that can still change, however long an alarm has been open.
    """
    process_batch = partial(update_alarms, store)
    state_columns = ["received_at", "cpu_temperature"]
    return start_deduplicated_stream(
        packets, store, "thermal_alarms", process_batch, as_of, every, state_columns
    )


def start_safe_mode_responses(
    packets: DataFrame,
    store: Store,
    as_of: AsOf = None,
    every: str | None = None,
    within_seconds: int = 900,
) -> StreamingQuery:
    """Maintain ``safe_mode_responses``: when safe mode followed each on-time critical reading.

    A reading is written immediately and matched to its response regardless of arrival order.
    """
    table = store.table("safe_mode_responses", "timestamp")

    def process_batch(batch: TrustedBatch) -> None:
        start = get_earliest_time(
            batch.fresh.filter(~is_late()), add_seconds("timestamp", -within_seconds)
        )
        responses_df = safe_mode_responses(batch.on_time_since(start), within_seconds)
        affected_days = table.days(start.day) if start else []
        if affected_days:
            unchanged_df = table.read(affected_days).filter(
                F.unix_micros("timestamp") < start.micros
            )
            responses_df = responses_df.unionByName(unchanged_df)
        batch.replace_days(table, affected_days, responses_df)

    state_columns = [
        "received_at",
        "operating_mode",
        "battery_temperature",
        *MONITORED_METRICS,
    ]
    return start_deduplicated_stream(
        packets,
        store,
        "safe_mode_responses",
        process_batch,
        as_of,
        every,
        state_columns,
    )
