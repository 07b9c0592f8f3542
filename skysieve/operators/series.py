"""Resampling, smoothing and compression of sensor time series with irregular timestamps."""

from collections.abc import Mapping, Sequence
from functools import reduce
from types import MappingProxyType

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skysieve.functions.times import (
    MAX_GAP_SECONDS,
    period_index,
    period_start,
    seconds_between,
)
from skysieve.operators import thinning
from skysieve.primitives.blocks import compute_block_widths, time_block, with_next
from skysieve.primitives.running import with_group_index
from skysieve.primitives.shaping import alias_columns
from skysieve.schema import EVENT_KEYS
from skysieve.session import checkpoint

RESAMPLED_METRICS = ("battery_voltage", "cpu_temperature", "signal_strength_db")

# Maps each metric to its output column.
SMOOTHED_COLUMNS = MappingProxyType(
    {
        "battery_voltage": "smoothed_voltage",
        "cpu_temperature": "smoothed_cpu_temperature",
    }
)

ERROR_TOLERANCES = MappingProxyType(
    {"battery_voltage": 0.1, "cpu_temperature": 5.0, "signal_strength_db": 10.0}
)

# After this many half-lives a weight is 3e-39, far below the precision of a double.
_DECAY_CUTOFF_HALF_LIVES = 128


def resample(
    records: DataFrame,
    step_seconds: int = 30,
    metrics: Sequence[str] = RESAMPLED_METRICS,
) -> DataFrame:
    """Interpolate readings linearly onto a regular grid, skipping gaps over ``MAX_GAP_SECONDS``.

    Each record is exploded into the grid times from its timestamp up to the next record's, which
    avoids building and joining a grid table. The operating mode is forward-filled.
    """
    start_micros = F.unix_micros("timestamp")
    end_micros = F.coalesce(F.unix_micros("next.timestamp") - 1, start_micros)
    first_step = period_index(F.timestamp_micros(start_micros - 1), step_seconds) + 1
    last_step = period_index(F.timestamp_micros(end_micros), step_seconds)
    grid_df = (
        with_next(records, metrics, MAX_GAP_SECONDS)
        .withColumn(
            "step",
            F.explode(
                F.when(first_step <= last_step, F.sequence(first_step, last_step))
            ),
        )
        .withColumn("grid_time", F.timestamp_seconds(F.col("step") * step_seconds))
    )
    is_interpolated = F.col("grid_time") > F.col("timestamp")
    fraction = (F.unix_micros("grid_time") - start_micros) / (
        F.unix_micros("next.timestamp") - start_micros
    )

    def interpolate_metric(name: str) -> Column:
        value = F.col(name)
        interpolated_value = value + (F.col("next")[name] - value) * fraction
        return F.when(is_interpolated, interpolated_value).otherwise(value).alias(name)

    return grid_df.select(
        "satellite_id",
        "grid_time",
        *map(interpolate_metric, metrics),
        "operating_mode",
        is_interpolated.alias("interpolated"),
    )


def smooth(
    records: DataFrame,
    half_life_seconds: int = 600,
    metrics: Mapping[str, str] = SMOOTHED_COLUMNS,
) -> DataFrame:
    """Compute an exponentially weighted moving average with a half-life of ``half_life_seconds``.

    The recurrence is linear, so each time block is smoothed independently and then corrected for
    its initialisation error, which decays at the same rate as the weights. Errors from earlier
    blocks are accumulated with the same scaled running sum as the readings.
    """
    cutoff_seconds = _DECAY_CUTOFF_HALF_LIVES * half_life_seconds
    block_width = compute_block_widths(records).column(
        lambda seconds: min(seconds, cutoff_seconds)
    )
    block_keys = ["satellite_id", "block_start"]

    def compute_decay(start: Column | str, end: Column | str) -> Column:
        return F.pow(0.5, seconds_between(start, end) / half_life_seconds)

    block_window = Window.partitionBy(*block_keys).orderBy("timestamp")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    gain = 1 - F.zeroifnull(
        compute_decay(F.lag("timestamp").over(block_window), "timestamp")
    )
    block_ewma_df = (
        records.withColumn("block_start", period_start("timestamp", block_width))
        .withColumns({"gain": gain, "scale": compute_decay("block_start", "timestamp")})
        .withColumns(
            {
                name: F.sum(F.col(name) * F.col("gain") / F.col("scale")).over(
                    running_window
                )
                * F.col("scale")
                for name in metrics
            }
        )
    )

    boundaries_df = block_ewma_df.groupBy(*block_keys).agg(
        F.min(F.struct("timestamp", *metrics)).alias("first"),
        F.max(F.struct("timestamp", *metrics)).alias("last"),
    )
    satellite_window = Window.partitionBy("satellite_id").orderBy("block_start")
    previous = F.col("before")
    first_timestamp = F.col("first.timestamp")
    # An initialisation error applies to its own cutoff period ("era") and the next, after which
    # it is negligible.
    period = period_index(first_timestamp, cutoff_seconds)
    period_window = Window.partitionBy("satellite_id", "era").orderBy("block_start")
    scale = compute_decay(
        F.timestamp_seconds(F.col("era") * cutoff_seconds), first_timestamp
    )

    def accumulate_error(name: str) -> Column:
        error = (previous[name] - F.col("first")[name]) * compute_decay(
            previous["timestamp"], first_timestamp
        )
        return F.zeroifnull(F.sum(error / scale).over(period_window) * scale).alias(
            name
        )

    corrections_df = (
        boundaries_df.withColumn("before", F.lag("last").over(satellite_window))
        .withColumn("era", F.explode(F.array(period, period + 1)))
        .withColumn("error", F.struct(first_timestamp, *map(accumulate_error, metrics)))
        .filter(F.col("era") == period)
        .select(*block_keys, "error")
    )
    error_decay = compute_decay("error.timestamp", "timestamp")
    smoothed = {
        output: F.col(name) + F.col("error")[name] * error_decay
        for name, output in metrics.items()
    }
    return block_ewma_df.join(corrections_df, block_keys).select(
        *EVENT_KEYS, *alias_columns(smoothed)
    )


def compress(
    records: DataFrame,
    error_tolerances: Mapping[str, float] = ERROR_TOLERANCES,
    chunk_records: int = 50_000,
    fan_in: int = 128,
) -> DataFrame:
    """Compress each series to a piecewise linear approximation within ``error_tolerances``.

    Series endpoints and the readings on either side of a gap are always kept. Each task
    simplifies at most ``chunk_records`` consecutive records of a series. Chunks are then merged
    hierarchically, ``fan_in`` at a time, using summaries of their boundary regions, so that no
    reading is kept just because it lies on a chunk boundary.
    """
    tolerances = dict(error_tolerances)

    def simplify_metrics(chunk_pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.concat(
            thinning.simplify_chunk(chunk_pdf, name, tolerance)
            for name, tolerance in tolerances.items()
        )

    def merge_boundaries(boundary_pdf: pd.DataFrame) -> pd.DataFrame:
        return thinning.simplify_span_boundaries(
            boundary_pdf, tolerances[boundary_pdf["metric"].iloc[0]], fan_in
        )

    indexed_df = with_group_index(
        records, keys=["satellite_id"], order=["timestamp"], bucket=time_block(records)
    )
    chunks_df = indexed_df.select(
        "satellite_id",
        F.floor(F.col("position") / chunk_records).alias("span"),
        F.unix_micros("timestamp").alias("micros"),
        *tolerances,
    )
    points_df = chunks_df.groupBy("satellite_id", "span").applyInPandas(
        simplify_metrics, thinning.POINTS_SCHEMA
    )
    max_series_length = (
        records.groupBy("satellite_id").count().agg(F.max("count")).first()[0] or 0
    )
    finalised_dfs, span_length = [], chunk_records
    while span_length < max_series_length:
        points_df = checkpoint(points_df)
        span_length = span_length * fan_in
        finalised_dfs.append(points_df.filter(~F.col("at_end")))
        boundaries_df = points_df.filter("at_end").withColumn(
            "parent", F.floor(F.col("span") / fan_in)
        )
        parent_spans = boundaries_df.groupBy("satellite_id", "metric", "parent")
        points_df = parent_spans.applyInPandas(merge_boundaries, thinning.POINTS_SCHEMA)
    retained_df = reduce(DataFrame.union, finalised_dfs, points_df).filter("kept")
    timestamp = F.timestamp_micros("micros").alias("timestamp")
    return retained_df.select("satellite_id", timestamp, "metric", "value")
