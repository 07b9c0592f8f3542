"""Aggregates over a trailing time window for each record, in linear time.

A sliding range frame makes Spark re-aggregate the whole frame for every row, so its cost is
quadratic in the reporting rate. Here time is split into periods as long as the frame. A frame is
then a suffix of one period plus a prefix of the next, and both are running aggregates
(van Herk 1992; Gil and Werman 1993). Nothing is subtracted, so minima and maxima are supported
and variances lose no precision. For a high-rate feed the periods are shorter, and the totals of
the full periods between suffix and prefix are combined by a second pass of the same algorithm.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skysieve.functions.times import MICROS_PER_SECOND, period_index
from skysieve.primitives.blocks import compute_block_widths
from skysieve.primitives.shaping import alias_columns

_PERIOD_KEYS = ["satellite_id", "_period"]


@dataclass(frozen=True)
class Measure:
    """An aggregate of ``value`` that can be computed by merging partial aggregates.

    ``part`` computes a partial aggregate over the given window, or over a group if that is None.
    ``pool`` combines partial aggregates over a running window, and ``merge`` combines two.
    """

    value: Column
    part: Callable[[Column, WindowSpec | None], Column]
    pool: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def count_of(condition: Column) -> Measure:
    """Return a measure that counts the records matching ``condition``."""
    return sum_of(condition.cast("long"))


def sum_of(value: Column) -> Measure:
    """Return a measure for the sum of the values, which is 0 if there are none."""
    return _self_merging_measure(
        value,
        lambda value, frame: F.zeroifnull(_over_optional_window(F.sum(value), frame)),
        add,
    )


def least_of(value: Column) -> Measure:
    """Return a measure for the minimum non-null value."""
    return _self_merging_measure(
        value, lambda value, frame: _over_optional_window(F.min(value), frame), F.least
    )


def greatest_of(value: Column) -> Measure:
    """Return a measure for the maximum non-null value."""
    return _self_merging_measure(
        value,
        lambda value, frame: _over_optional_window(F.max(value), frame),
        F.greatest,
    )


def moments_of(value: Column) -> Measure:
    """Return a measure for a struct of ``count``, ``mean`` and population ``variance``.

    All three are 0 if there are no values.
    """
    return Measure(value, _moments, _pool_moments, _merge_moments)


def with_trailing_aggregates(
    records: DataFrame, window_seconds: int, measures: Mapping[str, Measure]
) -> DataFrame:
    """Add each measure over the same satellite's records in the preceding ``window_seconds``.

    The window includes its start time and excludes the current record.
    """

    def largest_divisor(max_width: int) -> int:
        return next(
            width
            for width in range(min(window_seconds, max_width), 0, -1)
            if window_seconds % width == 0
        )

    def compute_partials(condition: Column, frame: WindowSpec | None) -> Column:
        partials = {
            name: m.part(F.when(condition, m.value), frame)
            for name, m in measures.items()
        }
        return F.struct(*alias_columns(partials))

    def pool_partials(condition: Column, frame: WindowSpec) -> Column:
        total = F.when(condition, F.col("_total"))
        return F.struct(
            *alias_columns(
                {name: m.pool(total[name], frame) for name, m in measures.items()}
            )
        )

    def merge_partials(a: Column, b: Column) -> Column:
        return F.struct(
            *alias_columns(
                {name: m.merge(a[name], b[name]) for name, m in measures.items()}
            )
        )

    widths = compute_block_widths(records)
    width = widths.column(largest_divisor)
    num_periods = widths.column(lambda w: window_seconds // largest_divisor(w))
    bucketed = records.withColumn("_period", period_index("timestamp", width))
    offset = F.pmod(F.unix_micros("timestamp"), width * MICROS_PER_SECOND)
    aggregated = _with_frame_aggregate(
        bucketed, "_period", offset, num_periods, compute_partials, merge_partials
    )
    if widths.least < window_seconds:
        totals = bucketed.filter(num_periods > 1).groupBy(*_PERIOD_KEYS)
        totals = totals.agg(compute_partials(F.lit(True), None).alias("_total"))
        bucketed_totals = totals.withColumn(
            "_era", F.floor(F.col("_period") / (num_periods - 1))
        )
        interior = _with_frame_aggregate(
            bucketed_totals,
            "_era",
            F.pmod("_period", num_periods - 1),
            F.lit(1),
            pool_partials,
            merge_partials,
        )
        boundary_agg = F.col("_frame")
        interior_agg = F.col("_between")
        aggregated = aggregated.join(
            interior.select(*_PERIOD_KEYS, boundary_agg.alias("_between")),
            _PERIOD_KEYS,
            "left",
        )
        frame_agg = F.when(interior_agg.isNull(), boundary_agg).otherwise(
            merge_partials(boundary_agg, interior_agg)
        )
        aggregated = aggregated.withColumn("_frame", frame_agg)
    return aggregated.select(*records.columns, "_frame.*")


def _with_frame_aggregate(
    df: DataFrame,
    period_col: str,
    offset: Column,
    lag: Column,
    agg_func: Callable,
    merge_func: Callable,
) -> DataFrame:
    """Merge the current period's prefix with the suffix of the period ``lag`` periods earlier.

    The prefix covers the rows before ``offset``, and the suffix those at or after it. To compute
    both in one partition, every row is also replicated into the period ``lag`` periods later.
    """
    is_replica = F.col("_lent")
    preceding_window = Window.partitionBy("satellite_id", period_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_agg = agg_func(~is_replica, preceding_window.orderBy("_phase"))
    suffix_agg = agg_func(
        is_replica, preceding_window.orderBy(F.desc("_phase"), F.desc("_lent"))
    )
    return (
        df.withColumn("_lent", F.explode(F.lit([False, True])))
        .withColumns(
            {
                period_col: F.col(period_col) + is_replica.cast("int") * lag,
                "_phase": offset,
            }
        )
        .withColumns({"_head": prefix_agg, "_tail": suffix_agg})
        .filter(~is_replica)
        .withColumn("_frame", merge_func(F.col("_tail"), F.col("_head")))
    )


def _self_merging_measure(value: Column, part: Callable, merge: Callable) -> Measure:
    return Measure(value, part, part, merge)


def _over_optional_window(agg_expr: Column, frame: WindowSpec | None) -> Column:
    return agg_expr if frame is None else agg_expr.over(frame)


def _moments(value: Column, frame: WindowSpec | None) -> Column:
    return F.struct(
        _over_optional_window(F.count(value), frame).alias("count"),
        F.zeroifnull(_over_optional_window(F.avg(value), frame)).alias("mean"),
        F.zeroifnull(_over_optional_window(F.var_pop(value), frame)).alias("variance"),
    )


def _pool_moments(part: Column, frame: WindowSpec) -> Column:
    """Pool moments over a frame, shifting by its first mean to avoid catastrophic cancellation."""
    inclusive_frame = frame.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shift = F.first(F.when(part["count"] > 0, part["mean"]), ignorenulls=True).over(
        inclusive_frame
    )
    delta = part["mean"] - shift
    count = F.sum(part["count"]).over(frame)
    first_moment, second_moment = (
        F.try_divide(F.sum(part["count"] * value).over(frame), count)
        for value in (delta, part["variance"] + delta * delta)
    )
    pooled = {
        "count": count,
        "mean": shift + first_moment,
        "variance": F.abs(second_moment - first_moment * first_moment),
    }
    return F.struct(
        *(F.zeroifnull(value).alias(name) for name, value in pooled.items())
    )


def _merge_moments(a: Column, b: Column) -> Column:
    """Merge two sets of moments (Chan, Golub and LeVeque 1979)."""
    count = a["count"] + b["count"]
    divisor = F.greatest(count, F.lit(1))
    weight_a = a["count"] / divisor
    weight_b = b["count"] / divisor
    delta = b["mean"] - a["mean"]
    within_variance = a["variance"] * weight_a + b["variance"] * weight_b
    return F.struct(
        count.alias("count"),
        (a["mean"] + delta * weight_b).alias("mean"),
        (within_variance + delta * delta * weight_a * weight_b).alias("variance"),
    )
