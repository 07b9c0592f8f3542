"""Health labels and fleet status reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysieve.functions.health import HEALTH_LABEL_COLUMNS, build_health_labels
from skysieve.functions.records import (
    CELL_DEGREES,
    degraded_signal_count,
    latest,
    latitude_cell,
    longitude_cell,
)
from skysieve.functions.times import seconds_between, utc_day
from skysieve.schema import PAYLOAD_COLUMNS

# Maps each rollup output column to the (label column, value) pair it counts.
_ROLLUP_COUNTS = {
    "battery_degraded": ("battery_health", "DEGRADED"),
    "battery_critical": ("battery_health", "CRITICAL"),
    "thermal_hot": ("thermal_status", "HOT"),
    "thermal_critical": ("thermal_status", "CRITICAL"),
    "signal_weak": ("signal_quality", "WEAK"),
    "signal_lost": ("signal_quality", "LOST"),
    "attitude_unstable": ("attitude_stable", False),
}


def with_health_labels(records: DataFrame) -> DataFrame:
    """Add the four health label columns, overwriting any that already exist."""
    return records.withColumns(build_health_labels())


def fleet_summary(records: DataFrame, satellite_id: str | None = None) -> DataFrame:
    """Summarise battery, thermal and signal health per satellite, sorted by id.

    ``satellite_id`` filters to one satellite; if empty or None, all satellites are included.
    """
    if satellite_id:
        records = records.filter(F.col("satellite_id") == satellite_id)
    return summarise_satellites(records).orderBy("satellite_id")


def summarise_satellites(records: DataFrame) -> DataFrame:
    """Return unsorted `fleet_summary` rows for a batch or streaming DataFrame."""
    summaries = records.groupBy("satellite_id").agg(*_summary_aggregations())
    return summaries.withColumn(
        "avg_battery_voltage", F.round("avg_battery_voltage", 3)
    )


def daily_summary(records: DataFrame) -> DataFrame:
    """Summarise each satellite per UTC day, without rounding the mean voltage."""
    day = utc_day("timestamp").alias("day")
    return records.groupBy("satellite_id", day).agg(*_summary_aggregations())


def count_anomalies(anomalies: DataFrame) -> DataFrame:
    """Count a detector's anomalies per metric, sorted by metric."""
    return (
        anomalies.groupBy("metric")
        .agg(F.count("*").alias("anomaly_count"))
        .orderBy("metric")
    )


def summarise_fleet_health(summary: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Aggregate a `fleet_summary` and anomalies into one row, with per-metric counts as JSON."""
    combined = summary.select("telemetry_count").unionByName(
        count_anomalies(anomalies), allowMissingColumns=True
    )
    entries = F.collect_list(
        F.when(F.isnotnull("metric"), F.struct("metric", "anomaly_count"))
    )
    return combined.agg(
        F.count("telemetry_count").alias("satellites"),
        F.zeroifnull(F.sum("telemetry_count")).alias("telemetry_rows"),
        F.zeroifnull(F.sum("anomaly_count")).alias("anomalies"),
        F.to_json(F.map_from_entries(F.sort_array(entries))).alias(
            "anomalies_by_metric"
        ),
    )


def latest_status(records: DataFrame, satellites: DataFrame) -> DataFrame:
    """Return each satellite's latest health status and its lag behind the fleet's latest record.

    Includes both registered satellites with no telemetry and unregistered satellites.
    """
    latest_records = records.groupBy("satellite_id").agg(
        F.max("timestamp").alias("last_timestamp"),
        *(latest(name).alias(name) for name in PAYLOAD_COLUMNS),
    )
    registry = satellites.select(
        "satellite_id", "retired_on", F.lit(True).alias("registered")
    )
    fleet_max_timestamp = records.agg(F.max("timestamp")).scalar()
    return (
        with_health_labels(latest_records)
        .join(registry, "satellite_id", "full")
        .select(
            "satellite_id",
            F.isnotnull("registered").alias("registered"),
            "retired_on",
            "last_timestamp",
            "operating_mode",
            *HEALTH_LABEL_COLUMNS,
            seconds_between("last_timestamp", fleet_max_timestamp).alias(
                "silent_seconds"
            ),
        )
    )


def build_health_rollup(records: DataFrame, satellites: DataFrame) -> DataFrame:
    """Roll up daily unhealthy record counts by satellite, bus model and fleet, plus a grand total.

    Records are pre-aggregated per satellite and day, so the join and rollup process only counts.
    """
    counts = [
        F.count_if(F.col(label) == value).alias(name)
        for name, (label, value) in _ROLLUP_COUNTS.items()
    ]
    grain = (
        F.when(F.grouping("day") == 1, "fleet")
        .when(F.grouping("bus_model") == 1, "fleet_day")
        .when(F.grouping("satellite_id") == 1, "model_day")
        .otherwise("satellite_day")
    )
    rollup_keys = ["day", "bus_model", "satellite_id"]
    return (
        with_health_labels(records)
        .groupBy(utc_day("timestamp").alias("day"), "satellite_id")
        .agg(F.count("*").alias("records"), *counts)
        .join(satellites.select("satellite_id", "bus_model"), "satellite_id", "left")
        .rollup(*rollup_keys)
        .agg(
            grain.alias("grain"),
            F.count_distinct("satellite_id").alias("satellite_count"),
            *(F.sum(name).alias(name) for name in ["records", *_ROLLUP_COUNTS]),
        )
        .select("grain", *rollup_keys, "records", "satellite_count", *_ROLLUP_COUNTS)
    )


def compute_signal_coverage(records: DataFrame) -> DataFrame:
    """Aggregate link quality per ground track grid cell, keyed by the cell's south-west corner."""
    degraded_count = F.col("weak_count") + F.col("lost_count")
    return (
        with_health_labels(records)
        .groupBy(
            (latitude_cell() * CELL_DEGREES).alias("cell_latitude"),
            (longitude_cell() * CELL_DEGREES).alias("cell_longitude"),
        )
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("satellite_id").alias("satellite_count"),
            F.avg("signal_strength_db").alias("mean_signal_db"),
            F.count_if(F.col("signal_quality") == "LOST").alias("lost_count"),
            F.count_if(F.col("signal_quality") == "WEAK").alias("weak_count"),
        )
        .withColumn("degraded_share", degraded_count / F.col("records"))
    )


def _summary_aggregations() -> list[Column]:
    return [
        F.count("*").alias("telemetry_count"),
        F.avg("battery_voltage").alias("avg_battery_voltage"),
        F.max("cpu_temperature").alias("max_cpu_temperature"),
        degraded_signal_count(),
    ]
