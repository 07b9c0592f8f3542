"""Queries for sensor distributions, outliers and trends."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skysieve.operators import anomalies, distributions, outliers, trends, verdicts
from skysieve.plans import anomalies as anomaly_plans
from skysieve.plans import shared_sql as sql
from skysieve.plans.settings import RECENT_FROM
from skysieve.sources.tables import read_table


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise sensor correlations per satellite to help identify coupled faults."""
    return distributions.compute_metric_correlations(
        read_table(spark, data_dir, "telemetry")
    )


METRIC_CORRELATIONS_SQL = f"""
WITH readings AS (FROM telemetry UNPIVOT (value FOR metric IN ({sql.SENSOR_COLUMNS})))
SELECT satellite_id, a.metric AS metric_a, b.metric AS metric_b, count(*) AS records,
    CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
        THEN corr(a.value, b.value) END AS correlation
FROM readings a JOIN readings b USING (satellite_id, timestamp)
WHERE a.metric < b.metric GROUP BY ALL"""


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between each sensor's recent and baseline values."""
    return distributions.compute_distribution_drift(
        read_table(spark, data_dir, "telemetry"), RECENT_FROM
    )


DISTRIBUTION_DRIFT_SQL = f"""
WITH shares AS (
    SELECT satellite_id, metric,
        count(*) FILTER (NOT recent) OVER series AS baseline_records,
        count(*) FILTER (recent) OVER series AS recent_records,
        count(*) FILTER (NOT recent) OVER (series ORDER BY value) / nullif(baseline_records, 0)
            - count(*) FILTER (recent) OVER (series ORDER BY value) / nullif(recent_records, 0)
            AS difference
    FROM (SELECT *, timestamp >= TIMESTAMPTZ '2025-03-08 00:00:00+00' AS recent FROM telemetry)
        UNPIVOT (value FOR metric IN ({sql.SENSOR_COLUMNS}))
    WINDOW series AS (PARTITION BY satellite_id, metric))
SELECT * EXCLUDE (difference), max(abs(difference)) AS drift FROM shares GROUP BY ALL"""


def approx_metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate four percentiles of every sensor, per satellite and for the fleet."""
    return distributions.estimate_metric_percentiles(
        read_table(spark, data_dir, "telemetry")
    )


def rolling_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings with an absolute z-score above 4 against the satellite's prior 30 minutes."""
    return outliers.rolling_outliers(read_table(spark, data_dir, "telemetry"))


ROLLING_OUTLIERS_SQL = f"""
SELECT satellite_id, timestamp, metric, value, count(*) OVER baseline AS baseline_records,
    avg(value) OVER baseline AS baseline_mean, stddev_samp(value) OVER baseline AS baseline_stddev,
    (value - baseline_mean) / baseline_stddev AS z_score
FROM telemetry UNPIVOT (value FOR metric IN ({sql.MONITORED_COLUMNS}))
WINDOW baseline AS (PARTITION BY satellite_id, metric ORDER BY epoch_us(timestamp)
    RANGE BETWEEN 1800000000 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_records >= 10 AND baseline_stddev >= 0.001 AND abs(z_score) > 4"""


def robust_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers per satellite and mode using the median absolute deviation (MAD)."""
    return outliers.robust_outliers(read_table(spark, data_dir, "telemetry"))


ROBUST_OUTLIERS_SQL = f"""
WITH centred AS (
    SELECT satellite_id, timestamp, metric, operating_mode, value,
        median(value) OVER (PARTITION BY satellite_id, operating_mode, metric) AS median_value
    FROM telemetry UNPIVOT (value FOR metric IN ({sql.MONITORED_COLUMNS})))
SELECT *, median(abs(value - median_value)) OVER alike AS mad,
    0.6745 * (value - median_value) / mad AS score
FROM centred WINDOW alike AS (PARTITION BY satellite_id, operating_mode, metric)
QUALIFY count(*) OVER alike >= 20 AND mad > 0 AND abs(score) > 3.5"""


def detector_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five detectors by alert volume, unique detections and operator review labels."""
    profiles_df = read_table(spark, data_dir, "threshold_profiles")
    detectors = {
        "threshold_anomalies": anomalies.threshold_anomalies,
        "profile_anomalies": partial(anomalies.profile_anomalies, profiles=profiles_df),
        "custom_detector": anomalies.sudden_jumps,
        "rolling_outliers": outliers.rolling_outliers,
        "robust_outliers": outliers.robust_outliers,
    }
    return verdicts.detector_scorecard(
        read_table(spark, data_dir, "telemetry"),
        read_table(spark, data_dir, "reviews"),
        detectors,
    )


_DETECTOR_QUERIES = {
    "threshold_anomalies": anomaly_plans.THRESHOLD_ANOMALIES_SQL,
    "profile_anomalies": anomaly_plans.PROFILE_ANOMALIES_SQL,
    "custom_detector": anomaly_plans.CUSTOM_DETECTOR_SQL,
    "rolling_outliers": ROLLING_OUTLIERS_SQL,
    "robust_outliers": ROBUST_OUTLIERS_SQL,
}
_ALL_FINDINGS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS detector, satellite_id, timestamp FROM ({query})"
    for name, query in _DETECTOR_QUERIES.items()
)

DETECTOR_SCORECARD_SQL = f"""
WITH flags AS (
    SELECT *, count(*) OVER (PARTITION BY satellite_id, timestamp) AS flagged_by
    FROM (SELECT *, count(*) AS findings FROM ({_ALL_FINDINGS_SQL}) GROUP BY ALL)
), verdicts AS (
    SELECT satellite_id, timestamp, last(is_fault ORDER BY reviewed_at, review_id) AS verdict
    FROM reviews SEMI JOIN telemetry USING (satellite_id, timestamp)
    WHERE is_fault IS NOT NULL GROUP BY ALL)
SELECT detector, coalesce(sum(findings), 0)::BIGINT AS anomalies, count(findings) AS flagged,
    count(*) FILTER (flagged_by = 1) AS flagged_alone, count(*) FILTER (verdict) AS confirmed,
    count(*) FILTER (NOT verdict) AS false_alarms,
    (SELECT count(*) FROM verdicts WHERE verdict) - confirmed AS missed,
    confirmed / nullif(confirmed + false_alarms, 0) AS alert_precision,
    confirmed / (SELECT nullif(count(*), 0) FROM verdicts WHERE verdict) AS fault_recall
FROM (SELECT unnest({list(_DETECTOR_QUERIES)}) AS detector)
    LEFT JOIN flags USING (detector) LEFT JOIN verdicts USING (satellite_id, timestamp)
GROUP BY detector"""


def clipped_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate operating limits per satellite and metric using iterative sigma clipping."""
    return outliers.sigma_clipped_limits(read_table(spark, data_dir, "telemetry"))


def cumulative_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gradual overheating below the anomaly threshold with an hourly temperature CUSUM."""
    return trends.detect_cusum_drift(read_table(spark, data_dir, "telemetry"))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each satellite's CPU temperature series at persistent level shifts."""
    return trends.detect_level_shifts(read_table(spark, data_dir, "telemetry"))


def battery_fade_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each satellite's voltage trend and forecast when it reaches the anomaly threshold."""
    return trends.battery_fade_forecast(read_table(spark, data_dir, "telemetry"))


BATTERY_FADE_FORECAST_SQL = f"""
SELECT satellite_id, count(*) AS records,
    if(records > 1, regr_slope(battery_voltage, days), NULL) AS slope_per_day,
    if(records > 1, regr_intercept(battery_voltage, days), NULL) AS fitted_voltage,
    CASE WHEN fitted_voltage <= 7.1 THEN 0
        WHEN slope_per_day < -0.000001 THEN (7.1 - fitted_voltage) / slope_per_day
        END AS days_to_limit
FROM (SELECT *, {sql.seconds_between("max(timestamp) OVER (PARTITION BY satellite_id)", "timestamp")}
          / 86400 AS days FROM telemetry)
GROUP BY satellite_id"""
