"""Statistical outlier detection using baselines derived from the data, not fixed thresholds."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysieve.functions.thresholds import MONITORED_METRICS
from skysieve.primitives.joins import Lookup, join_lookup
from skysieve.primitives.running import (
    median_from_counts,
    value_counts,
    with_cumulative_counts,
)
from skysieve.primitives.shaping import unpivot_metrics, stack_rows
from skysieve.primitives.trailing import moments_of, with_trailing_aggregates
from skysieve.schema import EVENT_KEYS
from skysieve.session import checkpoint

# The median absolute deviation of a standard normal distribution.
_NORMAL_MAD = 0.6745

# Keeps floating-point error from clipping a reading that lies exactly on a limit.
_CLIP_TOLERANCE = 1e-9

_SERIES_KEYS = ["satellite_id", "metric"]


def rolling_outliers(
    records: DataFrame,
    metrics: Sequence[str] = tuple(MONITORED_METRICS),
    baseline_seconds: int = 1800,
    max_z_score: float = 4.0,
    min_records: int = 10,
    min_stddev: float = 0.001,
) -> DataFrame:
    """Find outliers by z-score against each satellite's trailing ``baseline_seconds`` window.

    Baselines with too few records or too small a standard deviation are skipped.
    """
    baseline_aggs = {f"{name}_baseline": moments_of(F.col(name)) for name in metrics}
    baseline_df = with_trailing_aggregates(
        records, baseline_seconds, baseline_aggs
    ).select(
        *EVENT_KEYS,
        stack_rows(
            {
                "metric": name,
                "value": F.col(name),
                "baseline": F.col(f"{name}_baseline"),
            }
            for name in metrics
        ),
    )
    count = F.col("baseline.count")
    mean = F.col("baseline.mean")
    stddev = F.sqrt(F.try_divide(F.col("baseline.variance") * count, count - 1))
    z_score = F.try_divide(F.col("value") - mean, stddev)
    return (
        baseline_df.filter((count >= min_records) & (stddev >= min_stddev))
        .withColumns(
            {
                "baseline_records": count,
                "baseline_mean": mean,
                "baseline_stddev": stddev,
            }
        )
        .withColumn("z_score", z_score)
        .filter(F.abs("z_score") > max_z_score)
        .drop("baseline")
    )


def robust_outliers(
    records: DataFrame,
    metrics: Sequence[str] = tuple(MONITORED_METRICS),
    max_score: float = 3.5,
    min_records: int = 20,
) -> DataFrame:
    """Find outliers per satellite and operating mode using the modified z-score.

    The median and the median absolute deviation (MAD) are exact. Both come from one table of
    value counts, so the records themselves are scanned twice and not shuffled.
    """
    group_keys = ["satellite_id", "operating_mode", "metric"]
    readings_df = unpivot_metrics(records, [*EVENT_KEYS, "operating_mode"], metrics)
    counts_df = checkpoint(value_counts(readings_df, group_keys))
    medians_df = (
        with_cumulative_counts(counts_df, group_keys)
        .filter(F.col("copies_total") >= min_records)
        .groupBy(*group_keys)
        .agg(median_from_counts().alias("median_value"))
    )
    deviation = F.col("value") - F.col("median_value")
    abs_deviations_df = join_lookup(
        counts_df, medians_df, group_keys, spread="value"
    ).withColumn("value", F.abs(deviation))
    mad_df = (
        with_cumulative_counts(abs_deviations_df, group_keys)
        .groupBy(*group_keys, "median_value")
        .agg(median_from_counts().alias("mad"))
    )
    return (
        join_lookup(readings_df, mad_df, group_keys)
        .select(*EVENT_KEYS, "metric", "operating_mode", "value", "median_value", "mad")
        .withColumn("score", F.try_divide(deviation * _NORMAL_MAD, "mad"))
        .filter(F.abs("score") > max_score)
    )


def sigma_clipped_limits(
    records: DataFrame,
    metrics: Sequence[str] = tuple(MONITORED_METRICS),
    n_sigma: float = 3.0,
    max_passes: int = 20,
    values_per_task: int = 1_000_000,
) -> DataFrame:
    """Estimate limits per satellite and metric by iterative sigma clipping.

    Each pass discards readings more than ``n_sigma`` standard deviations from the mean of the
    remaining readings. Passes operate on value counts. A series with at most ``values_per_task``
    distinct values is processed in a single task; larger series take one Spark job per pass.
    """
    counts_df = checkpoint(
        value_counts(unpivot_metrics(records, ["satellite_id"], metrics), _SERIES_KEYS)
    )
    large_series = Lookup(
        counts_df.groupBy(*_SERIES_KEYS)
        .count()
        .filter(F.col("count") > values_per_task)
    )
    if not large_series.size:
        stats_df = _sigma_clip_in_pandas(counts_df, n_sigma, max_passes)
    else:
        small_df = join_lookup(
            counts_df, large_series, _SERIES_KEYS, "left_anti", spread="value"
        )
        large_df = join_lookup(
            counts_df, large_series, _SERIES_KEYS, "left_semi", spread="value"
        )
        stats_df = _sigma_clip_in_pandas(small_df, n_sigma, max_passes).unionByName(
            _sigma_clip_distributed(large_df, n_sigma, max_passes)
        )
    mean = F.col("mean_value")
    margin = F.col("stddev_value") * n_sigma
    return stats_df.withColumns(
        {"lower_limit": mean - margin, "upper_limit": mean + margin}
    )


def _sigma_clip_in_pandas(
    counts_df: DataFrame, n_sigma: float, max_passes: int
) -> DataFrame:
    def clip_series(series_key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("value")
        values = pdf["value"].to_numpy()
        counts = pdf["copies"].to_numpy()
        for pass_index in range(max_passes + 1):
            mean = values[0] + np.average(values - values[0], weights=counts)
            stddev = np.sqrt(np.average((values - mean) ** 2, weights=counts))
            inlier_mask = np.abs(values - mean) <= n_sigma * stddev + _CLIP_TOLERANCE
            if inlier_mask.all() or pass_index == max_passes:
                break
            values = values[inlier_mask]
            counts = counts[inlier_mask]
        return pd.DataFrame(
            [(*series_key, pdf["copies"].sum(), counts.sum(), mean, stddev)]
        )

    return counts_df.groupBy(*_SERIES_KEYS).applyInPandas(
        clip_series,
        "satellite_id string, metric string, records long, kept long, "
        "mean_value double, stddev_value double",
    )


def _sigma_clip_distributed(
    counts_df: DataFrame, n_sigma: float, max_passes: int
) -> DataFrame:
    """Sigma-clip in Spark. Inliers form an interval, so each pass only tightens its bounds."""
    value, count = F.col("value"), F.col("copies")
    bounds_df = counts_df.groupBy(*_SERIES_KEYS).agg(
        F.sum(count).alias("records"),
        (F.sum(value * count) / F.sum(count)).alias("centre"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    # Centre values on the previous mean to avoid catastrophic cancellation in the variance.
    deviation = value - F.col("centre")
    mean_shift = F.sum(deviation * count) / F.sum(count)
    variance = (
        F.sum(deviation * deviation * count) / F.sum(count) - mean_shift * mean_shift
    )
    mean = F.col("centre") + mean_shift
    stddev = F.when(F.min(value) < F.max(value), F.sqrt(F.abs(variance))).otherwise(0.0)
    margin = stddev * n_sigma + _CLIP_TOLERANCE
    for _ in range(max_passes + 1):
        stats_df = checkpoint(
            join_lookup(counts_df, bounds_df, _SERIES_KEYS, spread="value")
            .filter(value.between(F.col("low"), F.col("high")))
            .groupBy(*_SERIES_KEYS, "records", "centre")
            .agg(
                F.sum(count).alias("kept"),
                mean.alias("mean_value"),
                stddev.alias("stddev_value"),
                F.greatest(F.min(value), mean - margin).alias("low"),
                F.least(F.max(value), mean + margin).alias("high"),
                (F.greatest(F.max(value) - mean, mean - F.min(value)) > margin).alias(
                    "narrows"
                ),
            )
        )
        if stats_df.filter("narrows").isEmpty():
            break
        bounds_df = stats_df.withColumn("centre", F.col("mean_value")).select(
            *bounds_df.columns
        )
    return stats_df.select(
        *_SERIES_KEYS, "records", "kept", "mean_value", "stddev_value"
    )
