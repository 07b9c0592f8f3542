"""Per-satellite time series queries."""

from pyspark.sql import DataFrame, SparkSession

from skysieve.operators import series, timeline
from skysieve.plans import shared_sql as sql
from skysieve.sources.tables import read_table


def telemetry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find telemetry gaps over five minutes, with the satellite's last state before each gap."""
    return timeline.telemetry_gaps(read_table(spark, data_dir, "telemetry"))


TELEMETRY_GAPS_SQL = f"""
SELECT satellite_id, timestamp AS gap_start, lead(timestamp) OVER {sql.SATELLITE_TIME_WINDOW} AS gap_end,
    {sql.seconds_between("gap_start", "gap_end")} AS gap_seconds,
    operating_mode AS mode_before, signal_strength_db AS signal_before
FROM telemetry QUALIFY gap_seconds > 300"""


def reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group telemetry into sessions separated by gaps of at least five minutes."""
    return timeline.reporting_sessions(read_table(spark, data_dir, "telemetry"))


REPORTING_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, {sql.seconds_between("lag(timestamp) OVER w", "timestamp")} >= 300 AS opens
    FROM telemetry WINDOW w AS {sql.SATELLITE_TIME_WINDOW})
SELECT satellite_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS records,
    min(signal_strength_db) AS min_signal_strength_db,
    count(*) FILTER (signal_strength_db < -105) AS degraded_signal_count
FROM (SELECT *, count(*) FILTER (opens) OVER {sql.SATELLITE_TIME_WINDOW} AS run FROM marked)
GROUP BY satellite_id, run"""


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors stuck at one in-range value for at least five records and ten minutes."""
    return timeline.stuck_sensors(read_table(spark, data_dir, "telemetry"))


STUCK_SENSORS_SQL = f"""
WITH marked AS (
    SELECT *, value <> lag(value) OVER series
        OR {sql.seconds_between("lag(timestamp) OVER series", "timestamp")} > 300 AS opens
    FROM telemetry UNPIVOT (value FOR metric IN ({sql.SENSOR_COLUMNS}))
    WINDOW series AS (PARTITION BY satellite_id, metric ORDER BY timestamp))
SELECT satellite_id, metric, min(timestamp) AS started_at, max(timestamp) AS ended_at, value,
    count(*) AS records
FROM (SELECT *, count(*) FILTER (opens) OVER (
          PARTITION BY satellite_id, metric ORDER BY timestamp) AS run FROM marked)
GROUP BY satellite_id, metric, value, run
HAVING records >= 5 AND {sql.seconds_between("started_at", "ended_at")} >= 600"""


def health_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive records with the same health state into validity intervals."""
    return timeline.health_history(read_table(spark, data_dir, "telemetry"))


HEALTH_HISTORY_SQL = f"""
WITH changes AS (
    SELECT *, lag(state) OVER series AS previous_state, row_number() OVER series AS place,
        count(*) OVER (PARTITION BY satellite_id, subsystem) AS total
    FROM (SELECT satellite_id, timestamp, {sql.HEALTH_LABELS} FROM telemetry)
        UNPIVOT (state FOR subsystem IN (battery_health, thermal_status, signal_quality))
    WINDOW series AS (PARTITION BY satellite_id, subsystem ORDER BY timestamp)
    QUALIFY state IS DISTINCT FROM previous_state)
SELECT satellite_id, subsystem, timestamp AS valid_from, lead(timestamp) OVER series AS valid_to,
    state, previous_state, coalesce(lead(place) OVER series, total + 1) - place AS records
FROM changes WINDOW series AS (PARTITION BY satellite_id, subsystem ORDER BY timestamp)"""


def mode_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and anomalous dwell time per satellite, day and operating mode."""
    return timeline.mode_dwell(read_table(spark, data_dir, "telemetry"))


MODE_DWELL_SQL = f"""
WITH spans AS (
    SELECT *, epoch_us(timestamp) AS since,
        least(epoch_us(lead(timestamp) OVER {sql.SATELLITE_TIME_WINDOW}), since + 300000000) AS until
    FROM telemetry
), parts AS (
    SELECT *, least(until, epoch_us(day + 1)) - greatest(since, epoch_us(day)) AS micros
    FROM (SELECT *, {sql.utc_date("timestamp")} + unnest([0, 1]) AS day FROM spans))
SELECT satellite_id, day, operating_mode, sum(micros) / 1e6 AS mode_seconds,
    sum(if({sql.IS_ANOMALOUS}, micros, 0)) / 1e6 AS anomalous_seconds
FROM parts WHERE micros > 0 GROUP BY ALL"""


def mode_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each satellite's mode transitions and how many followed an anomaly."""
    return timeline.mode_transitions(read_table(spark, data_dir, "telemetry"))


MODE_TRANSITIONS_SQL = f"""
WITH changes AS (
    SELECT *, lag(operating_mode) OVER w AS from_mode, lag({sql.IS_ANOMALOUS}) OVER w AS troubled
    FROM telemetry WINDOW w AS {sql.SATELLITE_TIME_WINDOW}
    QUALIFY from_mode <> operating_mode
        AND {sql.seconds_between("lag(timestamp) OVER w", "timestamp")} <= 300)
SELECT satellite_id, from_mode, operating_mode AS to_mode, count(*) AS transitions,
    count(*) FILTER (troubled) AS after_anomaly, max(timestamp) AS last_at
FROM changes GROUP BY ALL"""


def resample_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample readings to a 30-second grid, interpolating gaps of up to five minutes."""
    return series.resample(read_table(spark, data_dir, "telemetry"))


_RESAMPLED_METRICS = "battery_voltage, cpu_temperature, signal_strength_db"

RESAMPLE_GRID_SQL = f"""
WITH pairs AS (
    SELECT *, epoch_us(timestamp) AS since, epoch_us(lead(timestamp) OVER w) AS until,
        {sql.format_columns(_RESAMPLED_METRICS, "lead({0}, 1, 0) OVER w AS next_{0}")}
    FROM telemetry WINDOW w AS {sql.SATELLITE_TIME_WINDOW}
), points AS (
    SELECT *, coalesce((point - since) / (until - since), 0) AS progress
    FROM (SELECT *, (since // 30000000 + unnest(range(11))) * 30000000 AS point FROM pairs)
    WHERE point = since OR (point > since AND point < until AND until - since <= 300000000))
SELECT satellite_id, make_timestamptz(point) AS grid_time,
    {sql.format_columns(_RESAMPLED_METRICS, "{0} + (next_{0} - {0}) * progress AS {0}")},
    operating_mode, point > since AS interpolated
FROM points"""


def smoothed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth voltage and CPU temperature with a ten-minute half-life."""
    return series.smooth(read_table(spark, data_dir, "telemetry"))


def compress_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample three sensor series for plotting, with bounded error at each dropped reading."""
    return series.compress(read_table(spark, data_dir, "telemetry"))
