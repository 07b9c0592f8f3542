"""Running sums, minima and maxima over groups of any size, and exact ranks built on them."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skysieve.session import checkpoint

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def with_running_aggregate(
    df: DataFrame,
    agg_func: Callable[[str], Column],
    columns: Sequence[str],
    *,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    backwards: bool = False,
    inclusive: bool = True,
) -> DataFrame:
    """Add the running aggregate ``<column>_so_far`` and the group aggregate ``<column>_total``.

    ``agg_func`` is ``F.sum``, ``F.min`` or ``F.max``. ``bucket`` subpartitions each group and
    must be non-decreasing in ``order``. Only the bucket subtotals share a group-wide window.
    Each bucket is then aggregated independently, seeded with a carry row for all earlier buckets.
    """
    direction = F.desc if backwards else F.asc
    bucketed = df.withColumn("_bucket", bucket)
    subtotals = bucketed.groupBy(*keys, "_bucket").agg(
        *(agg_func(name).alias(name) for name in columns)
    )
    group_window = Window.partitionBy(*keys).orderBy(direction("_bucket"))
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_rows = subtotals.select(
        *keys,
        "_bucket",
        F.lit(True).alias("_carry"),
        *(agg_func(name).over(preceding_window).alias(name) for name in columns),
        *(agg_func(name).over(full_window).alias(f"{name}_total") for name in columns),
    )
    running_window = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(F.desc_nulls_last("_carry"), *map(direction, order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    )
    running_aggs = {
        f"{name}_so_far": agg_func(name).over(running_window) for name in columns
    }
    totals = {
        f"{name}_total": F.first(f"{name}_total").over(running_window)
        for name in columns
    }
    return (
        bucketed.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(running_aggs | totals)
        .filter(F.isnull("_carry"))
        .drop("_bucket", "_carry")
    )


def with_group_index(
    df: DataFrame, *, keys: Sequence[str], order: Sequence[str], bucket: Column
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group; see `with_running_aggregate`."""
    with_ones = df.withColumn("_one", F.lit(1))
    numbered = with_running_aggregate(
        with_ones, F.sum, ["_one"], keys=keys, order=order, bucket=bucket
    )
    return numbered.select(*df.columns, (F.col("_one_so_far") - 1).alias("position"))


def with_global_index(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add each row's zero-based global ``position``, using one shuffle and no window.

    Rows are range-partitioned and sorted, and only the partition sizes are collected.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = checkpoint(
        sorted_df.withColumn("position", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("position", _ROW_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset_array = F.from_json(F.lit(str(list(offsets))), "array<long>")
    return indexed.withColumn(
        "position", F.get(offset_array, partition_id) + F.col("position") % 2**_ROW_BITS
    )


def value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the occurrences of each ``value`` per group as ``copies``.

    The result is small because sensor readings have low cardinality.
    """
    return df.groupBy(*keys, "value").agg(F.count("*").alias("copies"))


def with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], columns: Sequence[str] = ("copies",)
) -> DataFrame:
    """Add cumulative counts ordered by ``value``, giving the exact distribution of each group.

    Spark's built-in exact percentiles hold all values of a group in one buffer. Here the values
    are range-partitioned evenly, however tightly they are clustered.
    """
    partitioned = counts.repartitionByRange(*keys, "value").withColumn(
        "_range", F.spark_partition_id()
    )
    return with_running_aggregate(
        checkpoint(partitioned),
        F.sum,
        columns,
        keys=keys,
        order=["value"],
        bucket=F.col("_range"),
    ).drop("_range")


def percentile_from_counts(percent: int) -> Column:
    """Compute the nearest-rank percentile from the output of `with_cumulative_counts`."""
    reaches_percentile = F.col("copies_so_far") * 100 >= F.col("copies_total") * percent
    return F.min(F.when(reaches_percentile, F.col("value")))


def median_from_counts() -> Column:
    """Compute the median from the output of `with_cumulative_counts`.

    For an even count, this is the mean of the two middle values.
    """
    exceeds_half = F.col("copies_so_far") * 2 > F.col("copies_total")
    return (
        percentile_from_counts(50) + F.min(F.when(exceeds_half, F.col("value")))
    ) / 2
