"""Fleet health queries."""

from pyspark.sql import DataFrame, SparkSession

from skysieve.operators import fleet
from skysieve.operators.anomalies import threshold_anomalies
from skysieve.plans import shared_sql as sql
from skysieve.schema import EVENT_KEYS
from skysieve.sources.tables import read_table


def enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add battery, thermal, signal and attitude health labels to each validated record."""
    return fleet.with_health_labels(read_table(spark, data_dir, "telemetry"))


ENRICH_SQL = f"SELECT *, {sql.HEALTH_LABELS} FROM telemetry"


def battery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's battery voltage, temperature and health label."""
    battery_columns = ["battery_voltage", "battery_temperature"]
    return enrich(spark, data_dir).select(
        *EVENT_KEYS, *battery_columns, "battery_health"
    )


BATTERY_HEALTH_SQL = f"""
SELECT satellite_id, timestamp, battery_voltage, battery_temperature, battery_health
FROM ({ENRICH_SQL})"""


def thermal_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's CPU temperature and thermal status."""
    return enrich(spark, data_dir).select(
        *EVENT_KEYS, "cpu_temperature", "thermal_status"
    )


THERMAL_STATUS_SQL = f"""
SELECT satellite_id, timestamp, cpu_temperature, thermal_status FROM ({ENRICH_SQL})"""


def signal_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's signal strength and signal quality label."""
    return enrich(spark, data_dir).select(
        *EVENT_KEYS, "signal_strength_db", "signal_quality"
    )


SIGNAL_QUALITY_SQL = f"""
SELECT satellite_id, timestamp, signal_strength_db, signal_quality FROM ({ENRICH_SQL})"""


def attitude_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's attitude error and stability flag."""
    return enrich(spark, data_dir).select(
        *EVENT_KEYS, "attitude_error_deg", "attitude_stable"
    )


ATTITUDE_STABLE_SQL = f"""
SELECT satellite_id, timestamp, attitude_error_deg, attitude_stable FROM ({ENRICH_SQL})"""


def fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-satellite record and degraded-signal counts, mean voltage and max CPU temperature."""
    return fleet.fleet_summary(read_table(spark, data_dir, "telemetry"))


FLEET_SUMMARY_SQL = f"""
SELECT satellite_id, {sql.ROUNDED_SUMMARY_AGGREGATES} FROM telemetry GROUP BY ALL ORDER BY ALL"""


def satellite_summary(
    spark: SparkSession, data_dir: str, satellite_id: str | None = "SAT-042"
) -> DataFrame:
    """Return the fleet summary for one satellite, or for all if the ID is empty or None."""
    return fleet.fleet_summary(read_table(spark, data_dir, "telemetry"), satellite_id)


SATELLITE_SUMMARY_SQL = (
    f"SELECT * FROM ({FLEET_SUMMARY_SQL}) WHERE satellite_id = 'SAT-042'"
)


def fleet_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fleet-wide satellite, record and anomaly counts as a single row."""
    telemetry_df = read_table(spark, data_dir, "telemetry")
    return fleet.summarise_fleet_health(
        fleet.summarise_satellites(telemetry_df), threshold_anomalies(telemetry_df)
    )


FLEET_HEALTH_SQL = f"""
WITH {sql.anomalies_cte("telemetry")}
SELECT count(DISTINCT satellite_id) AS satellites, count(*) AS telemetry_rows,
    (SELECT count(*) FROM anomalies) AS anomalies,
    (SELECT coalesce(to_json(histogram(metric))::VARCHAR, '{{}}') FROM anomalies)
        AS anomalies_by_metric
FROM telemetry"""


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each satellite's latest health and data staleness, including those with no telemetry."""
    return fleet.latest_status(
        read_table(spark, data_dir, "telemetry"),
        read_table(spark, data_dir, "satellites"),
    )


LATEST_STATUS_SQL = f"""
WITH newest AS (
    SELECT satellite_id, timestamp AS last_timestamp, operating_mode, {sql.HEALTH_LABELS},
        {sql.seconds_between("timestamp", "max(timestamp) OVER ()")} AS silent_seconds
    FROM telemetry QUALIFY timestamp = max(timestamp) OVER (PARTITION BY satellite_id))
SELECT satellite_id, orbit_plane IS NOT NULL AS registered, retired_on,
    newest.* EXCLUDE (satellite_id)
FROM newest FULL JOIN satellites USING (satellite_id)"""


def health_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily counts of unhealthy records at satellite, bus model and fleet level."""
    return fleet.build_health_rollup(
        read_table(spark, data_dir, "telemetry"),
        read_table(spark, data_dir, "satellites"),
    )


HEALTH_ROLLUP_SQL = f"""
SELECT CASE grouping(day, bus_model, satellite_id) WHEN 0 THEN 'satellite_day'
        WHEN 1 THEN 'model_day' WHEN 3 THEN 'fleet_day' ELSE 'fleet' END AS grain,
    day, bus_model, satellite_id, count(*) AS records,
    count(DISTINCT satellite_id) AS satellite_count,
    count(*) FILTER (battery_health = 'DEGRADED') AS battery_degraded,
    count(*) FILTER (battery_health = 'CRITICAL') AS battery_critical,
    count(*) FILTER (thermal_status = 'HOT') AS thermal_hot,
    count(*) FILTER (thermal_status = 'CRITICAL') AS thermal_critical,
    count(*) FILTER (signal_quality = 'WEAK') AS signal_weak,
    count(*) FILTER (signal_quality = 'LOST') AS signal_lost,
    count(*) FILTER (NOT attitude_stable) AS attitude_unstable
FROM (SELECT satellite_id, bus_model, {sql.utc_date("timestamp")} AS day, {sql.HEALTH_LABELS}
      FROM telemetry LEFT JOIN satellites USING (satellite_id))
GROUP BY ROLLUP (day, bus_model, satellite_id) HAVING count(*) > 0"""


def signal_coverage_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate signal quality on a five-degree grid to find regions of weak or lost signal."""
    return fleet.compute_signal_coverage(read_table(spark, data_dir, "telemetry"))


SIGNAL_COVERAGE_GRID_SQL = """
SELECT if(latitude = 90, 85, 5 * floor(latitude / 5))::INT AS cell_latitude,
    if(longitude = 180, -180, 5 * floor(longitude / 5))::INT AS cell_longitude,
    count(*) AS records, count(DISTINCT satellite_id) AS satellite_count,
    avg(signal_strength_db) AS mean_signal_db,
    count(*) FILTER (signal_strength_db < -125) AS lost_count,
    count(*) FILTER (signal_strength_db >= -125 AND signal_strength_db < -105) AS weak_count,
    (lost_count + weak_count) / records AS degraded_share
FROM telemetry GROUP BY 1, 2"""
