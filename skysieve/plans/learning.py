"""Queries that train and apply models on telemetry."""

from pyspark.sql import DataFrame, SparkSession

from skysieve.models import covariance, orbits, regimes, risk, signatures, thermal
from skysieve.plans.settings import SCORE_FROM
from skysieve.sources.tables import read_table


def thermal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CPU temperature residuals for records in the scoring period."""
    return thermal.compute_thermal_residuals(
        read_table(spark, data_dir, "telemetry"), SCORE_FROM
    )


def multivariate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag multivariate outliers per operating mode in the scoring period."""
    return covariance.score_multivariate_outliers(
        read_table(spark, data_dir, "telemetry"), SCORE_FROM
    )


def operating_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the fleet's sensor readings into six regimes and assign each record to one."""
    return regimes.cluster_operating_regimes(read_table(spark, data_dir, "telemetry"))


def fault_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on operator review labels and predict fault probabilities."""
    return risk.predict_fault_probabilities(
        read_table(spark, data_dir, "telemetry"),
        read_table(spark, data_dir, "reviews"),
        SCORE_FROM,
    )


def safe_mode_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from recent readings whether a satellite will be in safe mode within ten minutes."""
    return risk.predict_safe_mode_risks(
        read_table(spark, data_dir, "telemetry"), SCORE_FROM
    )


def unusual_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank 15-minute windows with no anomalies by deviation from the normal orbital pattern."""
    return orbits.rank_unusual_sequences(read_table(spark, data_dir, "telemetry"))


def fault_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster fault episodes by their sensor time series to identify recurring fault types."""
    return signatures.cluster_fault_signatures(read_table(spark, data_dir, "telemetry"))
