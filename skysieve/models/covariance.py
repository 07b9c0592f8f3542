"""Multivariate outlier detection using Mahalanobis distance within each operating mode."""

from datetime import datetime
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysieve.functions.records import varies
from skysieve.functions.times import to_timestamp_column
from skysieve.primitives.shaping import create_small_table
from skysieve.schema import EVENT_KEYS, OPERATING_MODES, SENSOR_COLUMNS

# The 99.9th percentile of the chi-squared distribution with seven degrees of freedom.
OUTLIER_THRESHOLD = 24.32

# A correlation matrix with a smaller eigenvalue is numerically singular in double precision.
_MIN_EIGENVALUE = 1e-11


def fit_mode_models(training: DataFrame, min_records: int = 50) -> DataFrame:
    """Fit each mode's ``mean`` and the ``whitening`` matrix that decorrelates its sensors.

    The result has at most one row per operating mode, and none for a mode with too few records
    or a singular covariance.
    """
    pairs = combinations_with_replacement(SENSOR_COLUMNS, 2)
    moments = (
        training.filter(F.col("operating_mode").isin(*OPERATING_MODES))
        .groupBy("operating_mode")
        .agg(
            F.count("*").alias("records"),
            F.array(*map(F.avg, SENSOR_COLUMNS)).alias("mean"),
            F.array(*(F.covar_samp(a, b) for a, b in pairs)).alias("covariances"),
            F.least(*map(varies, SENSOR_COLUMNS)).alias("all_vary"),
        )
        .filter(F.col("all_vary") & (F.col("records") >= min_records))
    )
    models = [
        (row.operating_mode, row.mean, whitening)
        for row in moments.collect()
        if (whitening := _compute_whitening_matrix(row.covariances))
    ]
    schema = "operating_mode string, mean array<double>, whitening array<array<double>>"
    return create_small_table(training.sparkSession, models, schema)


def score_multivariate_outliers(
    records: DataFrame, score_from: datetime, max_score: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Fit on records before ``score_from`` and score the rest; null for modes without a model."""
    is_scored = F.col("timestamp") >= to_timestamp_column(score_from)
    models = fit_mode_models(records.filter(~is_scored))
    centred = [F.col(name) - F.col("mean")[i] for i, name in enumerate(SENSOR_COLUMNS)]
    whitened = [
        sum(F.col("whitening")[row][i] * centred[i] for i in range(row + 1))
        for row in range(len(SENSOR_COLUMNS))
    ]
    score = sum(component * component for component in whitened)
    return (
        records.filter(is_scored)
        .join(F.broadcast(models), "operating_mode", "left")
        .select(*EVENT_KEYS, "operating_mode", score.alias("score"))
        .withColumn("is_outlier", F.col("score") > max_score)
    )


def _compute_whitening_matrix(upper_triangle: list[float]) -> list[list[float]] | None:
    """Return the inverse Cholesky factor of the covariance matrix, or None if it is singular.

    The rank test uses the correlation matrix so that it does not depend on sensor units.
    """
    covariance = np.zeros((len(SENSOR_COLUMNS), len(SENSOR_COLUMNS)))
    rows, columns = np.triu_indices(len(SENSOR_COLUMNS))
    covariance[rows, columns] = covariance[columns, rows] = upper_triangle
    stddevs = np.sqrt(covariance.diagonal())
    correlation = covariance / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlation)[0] < _MIN_EIGENVALUE:
        return None
    return (np.linalg.inv(np.linalg.cholesky(correlation)) / stddevs).tolist()
