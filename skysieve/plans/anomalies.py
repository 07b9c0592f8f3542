"""Queries that detect threshold anomalies and enrich them with context."""

from pyspark.sql import DataFrame, SparkSession

from skysieve.operators import anomalies, fleet, incidents, safety, verdicts
from skysieve.plans import shared_sql as sql
from skysieve.sources.tables import read_table


def threshold_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every threshold violation with its metric, value, threshold and direction."""
    return anomalies.threshold_anomalies(read_table(spark, data_dir, "telemetry"))


THRESHOLD_ANOMALIES_SQL = f"""
WITH {sql.anomalies_cte("telemetry")}
SELECT satellite_id, timestamp, metric, value, threshold, direction FROM anomalies"""


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fleet's anomalies per metric."""
    return fleet.count_anomalies(threshold_anomalies(spark, data_dir))


ANOMALY_COUNTS_SQL = f"""
WITH {sql.anomalies_cte("telemetry")}
SELECT metric, count(*) AS anomaly_count FROM anomalies GROUP BY ALL ORDER BY ALL"""


def custom_detector(
    spark: SparkSession,
    data_dir: str,
    detector: anomalies.Detector = anomalies.sudden_jumps,
) -> DataFrame:
    """Run the given detector; the default detects sudden jumps between readings."""
    return anomalies.run_detector(read_table(spark, data_dir, "telemetry"), detector)


CUSTOM_DETECTOR_SQL = f"""
WITH jumps AS (
    SELECT satellite_id, timestamp, metric, round(value - lag(value) OVER series, 6) AS value
    FROM telemetry UNPIVOT (value FOR metric IN ({sql.MONITORED_COLUMNS}))
    WINDOW series AS (PARTITION BY satellite_id, metric ORDER BY timestamp)
    QUALIFY {sql.seconds_between("lag(timestamp) OVER series", "timestamp")} <= 120)
SELECT jumps.*, sign(value) * most AS threshold, if(value > 0, '>', '<') AS direction
FROM jumps JOIN (VALUES ('cpu_temperature', 15::DOUBLE), ('battery_voltage', 0.4),
    ('signal_strength_db', 20)) limits(metric, most) USING (metric)
WHERE abs(value) > most"""


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect in-range positions that imply an impossible ground speed since the previous record."""
    return anomalies.detect_position_jumps(read_table(spark, data_dir, "telemetry"))


POSITION_JUMPS_SQL = f"""
WITH steps AS (
    SELECT *, {sql.seconds_between("lag(timestamp) OVER w", "timestamp")} AS seconds,
        sin(radians(latitude - lag(latitude) OVER w) / 2) ^ 2
            + cos(radians(latitude)) * cos(radians(lag(latitude) OVER w))
            * sin(radians(longitude - lag(longitude) OVER w) / 2) ^ 2 AS haversine,
        2 * 6371 * asin(sqrt(least(haversine, 1))) AS km
    FROM telemetry WINDOW w AS {sql.SATELLITE_TIME_WINDOW})
SELECT satellite_id, timestamp, 'ground_speed' AS metric, km / seconds AS value,
    12::DOUBLE AS threshold, '>' AS direction
FROM steps WHERE seconds <= 300 AND km >= 50 AND value > 12"""


def profile_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies using each satellite's threshold profile as of the record's timestamp."""
    return anomalies.profile_anomalies(
        read_table(spark, data_dir, "telemetry"),
        read_table(spark, data_dir, "threshold_profiles"),
    )


PROFILE_ANOMALIES_SQL = f"""
WITH {sql.LIMITS}, profiled AS (
    SELECT t.*, p.* EXCLUDE (satellite_id) FROM telemetry t LEFT JOIN threshold_profiles p
        ON t.satellite_id = p.satellite_id AND effective_from <= timestamp
    QUALIFY row_number() OVER (
        PARTITION BY t.satellite_id, timestamp ORDER BY effective_from DESC, profile_id DESC) = 1)
SELECT * FROM (
    SELECT satellite_id, timestamp, metric, value,
        coalesce(CASE metric WHEN 'cpu_temperature' THEN max_cpu_temperature
            WHEN 'battery_voltage' THEN min_battery_voltage
            WHEN 'attitude_error_deg' THEN max_attitude_error_deg
            ELSE min_signal_strength_db END, threshold) AS threshold,
        direction, profile_id
    FROM profiled UNPIVOT (value FOR metric IN ({sql.MONITORED_COLUMNS})) JOIN limits USING (metric))
WHERE {sql.VIOLATES_THRESHOLD}"""


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge anomalies at most five minutes apart into episodes, so that each fault raises one alert."""
    return incidents.anomaly_episodes(threshold_anomalies(spark, data_dir))


ANOMALY_EPISODES_SQL = f"""
WITH {sql.anomalies_cte("telemetry")}, marked AS (
    SELECT *, {sql.seconds_between("lag(timestamp) OVER series", "timestamp")} > 300 AS opens
    FROM anomalies WINDOW series AS (PARTITION BY satellite_id, metric ORDER BY timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY satellite_id, metric ORDER BY timestamp)
        AS episode, if(direction = '>', -value, value) AS mildness
    FROM marked)
SELECT satellite_id, metric, min(timestamp) AS started_at, max(timestamp) AS ended_at,
    count(*) AS anomalies, arg_min(value, mildness) AS worst_value,
    first(timestamp ORDER BY mildness, timestamp) AS worst_at
FROM numbered GROUP BY satellite_id, metric, episode"""


def anomalies_in_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalies within maintenance windows to distinguish them from those that need attention."""
    windows = read_table(spark, data_dir, "maintenance_windows")
    return incidents.anomalies_in_maintenance(
        threshold_anomalies(spark, data_dir), windows
    )


ANOMALIES_IN_MAINTENANCE_SQL = f"""
WITH {sql.anomalies_cte("telemetry")}
SELECT a.satellite_id, timestamp, metric, value, count(window_id) > 0 AS planned,
    count(window_id) AS window_count, last(window_id ORDER BY starts_at, window_id) AS window_id
FROM anomalies a LEFT JOIN maintenance_windows w ON a.satellite_id = w.satellite_id
    AND starts_at <= timestamp AND (ends_at IS NULL OR timestamp < ends_at)
GROUP BY ALL"""


def worst_satellites_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five satellites per day by their share of anomalous records."""
    return incidents.rank_satellites_by_daily_anomaly_rate(
        read_table(spark, data_dir, "telemetry")
    )


WORST_SATELLITES_DAILY_SQL = f"""
SELECT day, (row_number() OVER (
        PARTITION BY day ORDER BY share DESC, anomalous_records DESC, satellite_id))::INT AS place,
    satellite_id, records, anomalous_records, share
FROM (SELECT {sql.utc_date("timestamp")} AS day, satellite_id, count(*) AS records,
          count(*) FILTER ({sql.IS_ANOMALOUS}) AS anomalous_records,
          anomalous_records / records AS share
      FROM telemetry GROUP BY 1, 2)
WHERE records >= 20 AND anomalous_records > 0 QUALIFY place <= 5"""


def fleet_wide_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 30-minute windows where many satellites show the same anomaly, suggesting a common cause."""
    return incidents.fleet_wide_events(read_table(spark, data_dir, "telemetry"))


FLEET_WIDE_EVENTS_SQL = f"""
WITH {sql.LIMITS}, per_satellite AS (
    SELECT {sql.period_start("timestamp", 1800)} AS window_start, metric, satellite_id,
        count(*) AS records, count(*) FILTER ({sql.VIOLATES_THRESHOLD}) AS violations
    FROM telemetry UNPIVOT (value FOR metric IN ({sql.MONITORED_COLUMNS})) JOIN limits USING (metric)
    GROUP BY ALL)
SELECT window_start, metric, count(*) AS reporting,
    count(*) FILTER (violations * 5 >= records) AS affected, sum(violations)::BIGINT AS anomalies
FROM per_satellite GROUP BY ALL HAVING affected >= 3 AND affected * 10 >= reporting * 3"""


def anomaly_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster anomalies that are adjacent in space and time, across satellites."""
    return incidents.anomaly_clusters(read_table(spark, data_dir, "telemetry"))


def safe_mode_precursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the 15 minutes before each entry into safe mode, for fault investigation."""
    return safety.safe_mode_precursors(read_table(spark, data_dir, "telemetry"))


SAFE_MODE_PRECURSORS_SQL = f"""
WITH entries AS (
    SELECT satellite_id, timestamp AS entered_at, lag(operating_mode) OVER w AS previous_mode
    FROM telemetry WINDOW w AS {sql.SATELLITE_TIME_WINDOW}
    QUALIFY operating_mode = 'SAFE' AND previous_mode <> 'SAFE'
        AND {sql.seconds_between("lag(timestamp) OVER w", "timestamp")} <= 300)
SELECT entries.*, count(*) AS records, max(cpu_temperature) AS max_cpu_temperature,
    min(battery_voltage) AS min_battery_voltage, max(attitude_error_deg) AS max_attitude_error_deg,
    min(signal_strength_db) AS min_signal_strength_db,
    count(*) FILTER ({sql.IS_ANOMALOUS}) AS anomalous_records,
    min(timestamp) FILTER ({sql.IS_ANOMALOUS}) AS first_anomaly_at
FROM entries JOIN telemetry USING (satellite_id)
WHERE timestamp < entered_at AND {sql.seconds_between("timestamp", "entered_at")} <= 900
GROUP BY ALL"""


def safe_mode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether safe mode followed each critical reading in time, using historical telemetry."""
    return safety.safe_mode_responses(read_table(spark, data_dir, "telemetry"))


SAFE_MODE_RESPONSES_SQL = sql.safe_mode_responses_query("telemetry")


def thermal_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List overheating alarms in historical telemetry, raised above 85 and cleared below 75."""
    return safety.thermal_alarms(read_table(spark, data_dir, "telemetry"))


THERMAL_ALARMS_SQL = sql.thermal_alarms_query("telemetry")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how alert volume and agreement with operator verdicts vary with each threshold."""
    return verdicts.threshold_sweep(
        read_table(spark, data_dir, "telemetry"), read_table(spark, data_dir, "reviews")
    )


THRESHOLD_SWEEP_SQL = f"""
WITH {sql.LIMITS}, steps AS (
    SELECT metric, direction, step::INT AS step, round(threshold + step * CASE metric
        WHEN 'battery_voltage' THEN 0.05 WHEN 'attitude_error_deg' THEN 0.25 ELSE 1 END, 2)
        AS threshold
    FROM (SELECT *, unnest(range(-10, 11)) AS step FROM limits)
), verdicts AS (
    SELECT satellite_id, timestamp, last(is_fault ORDER BY reviewed_at, review_id) AS verdict
    FROM reviews WHERE is_fault IS NOT NULL GROUP BY ALL
), checks AS (
    SELECT *, {sql.VIOLATES_THRESHOLD} AS violates FROM steps
    LEFT JOIN (FROM telemetry UNPIVOT (value FOR metric IN ({sql.MONITORED_COLUMNS}))) USING (metric)
    LEFT JOIN verdicts USING (satellite_id, timestamp))
SELECT metric, step, threshold, count(*) FILTER (violates) AS anomalies,
    count(DISTINCT satellite_id) FILTER (violates) AS satellite_count,
    count(*) FILTER (violates AND verdict) AS confirmed,
    count(*) FILTER (violates AND NOT verdict) AS false_alarms,
    count(*) FILTER (NOT violates AND verdict) AS missed
FROM checks GROUP BY ALL"""


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 normal and 20 anomalous records per satellite, with weights, for operator review."""
    return verdicts.review_sample(read_table(spark, data_dir, "telemetry"))
