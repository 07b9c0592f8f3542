"""Per-satellite sensor statistics: percentiles, correlations and distribution drift."""

from datetime import datetime
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysieve.functions.records import varies
from skysieve.functions.times import to_timestamp_column
from skysieve.primitives.running import with_cumulative_counts
from skysieve.primitives.shaping import unpivot_metrics, stack_rows
from skysieve.schema import SENSOR_COLUMNS

_PERCENTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def compute_metric_correlations(records: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per satellite and sensor pair; null for a constant sensor."""
    pairs = list(combinations(sorted(SENSOR_COLUMNS), 2))
    moments = records.groupBy("satellite_id").agg(
        F.count("*").alias("records"),
        *(
            F.when(varies(name), F.stddev_pop(name)).alias(name)
            for name in SENSOR_COLUMNS
        ),
        *(F.covar_pop(a, b).alias(f"{a}_with_{b}") for a, b in pairs),
    )
    correlation_rows = (
        {
            "metric_a": a,
            "metric_b": b,
            "records": F.col("records"),
            "correlation": F.try_divide(f"{a}_with_{b}", F.col(a) * F.col(b)),
        }
        for a, b in pairs
    )
    return moments.select("satellite_id", stack_rows(correlation_rows))


def compute_distribution_drift(records: DataFrame, recent_from: datetime) -> DataFrame:
    """Compute each sensor's exact Kolmogorov-Smirnov distance between recent and earlier values."""
    group_keys = ["satellite_id", "metric"]
    labelled = records.withColumn(
        "is_recent", F.col("timestamp") >= to_timestamp_column(recent_from)
    )
    counts = (
        unpivot_metrics(labelled, ["satellite_id", "is_recent"], SENSOR_COLUMNS)
        .groupBy(*group_keys, "value")
        .agg(
            F.count_if(~F.col("is_recent")).alias("baseline"),
            F.count_if("is_recent").alias("recent"),
        )
    )
    baseline_cdf = F.try_divide("baseline_so_far", "baseline_total")
    recent_cdf = F.try_divide("recent_so_far", "recent_total")
    return (
        with_cumulative_counts(counts, group_keys, ["baseline", "recent"])
        .groupBy(*group_keys)
        .agg(
            F.sum("baseline").alias("baseline_records"),
            F.sum("recent").alias("recent_records"),
            F.max(F.abs(baseline_cdf - recent_cdf)).alias("drift"),
        )
    )


def estimate_metric_percentiles(
    records: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each sensor's percentiles per satellite and fleet-wide (null satellite_id)."""
    probabilities = list(_PERCENTILES.values())
    accuracy = int(1 / rank_error)
    estimates = [
        F.percentile_approx(name, probabilities, accuracy).alias(name)
        for name in SENSOR_COLUMNS
    ]
    aggregations = [F.count("*").alias("records"), *estimates]
    per_satellite = records.groupBy("satellite_id").agg(*aggregations)
    fleet = records.agg(*aggregations).filter(F.col("records") > 0)
    combined = per_satellite.unionByName(fleet, allowMissingColumns=True)
    return unpivot_metrics(
        combined, ["satellite_id", "records"], SENSOR_COLUMNS
    ).select(
        "satellite_id",
        "metric",
        "records",
        *(F.get("value", index).alias(name) for index, name in enumerate(_PERCENTILES)),
    )
