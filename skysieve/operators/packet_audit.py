"""Data quality audits of decoded, unvalidated packets. Rows sharing a packet_id are one packet."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysieve.functions.times import seconds_between, utc_day
from skysieve.functions.validity import AsOf, field_is_valid, record_is_valid
from skysieve.operators.dedup import deduplicate_valid_packets
from skysieve.primitives.blocks import time_block
from skysieve.primitives.running import (
    median_from_counts,
    percentile_from_counts,
    value_counts,
    with_cumulative_counts,
    with_running_aggregate,
)
from skysieve.primitives.shaping import stack_rows
from skysieve.schema import ARRIVAL_ORDER, EVENT_KEYS, FIELD_BY_NAME, NUMERIC_COLUMNS
from skysieve.session import checkpoint

# 2**14 registers estimate a distinct count with a standard error of 0.8%.
_SKETCH_BITS = 14


def find_range_violations(packets: DataFrame) -> DataFrame:
    """List every null, non-finite or out-of-range numeric value, with any violated bound."""
    # Check for NaN explicitly: Parquet statistics ignore it, so filter pushdown could skip it.
    violation_conditions = (
        F.isnull(name) | F.isnan(name) | ~field_is_valid(FIELD_BY_NAME[name])
        for name in NUMERIC_COLUMNS
    )
    problem = F.col("problem")
    bound = F.when(problem == "below", F.col("low")).when(
        problem == "above", F.col("high")
    )
    return (
        _check_numeric_fields(packets.filter(reduce(or_, violation_conditions)))
        .filter(problem.isNotNull())
        .select(
            "packet_id",
            "field",
            problem,
            F.when(bound.isNotNull(), F.col("value")).alias("value"),
            bound.alias("bound"),
        )
    )


def profile_numeric_fields(packets: DataFrame) -> DataFrame:
    """Count null and invalid values per numeric field, and compute exact statistics on the rest."""
    problem = F.col("problem")
    value = F.col("value")
    count = F.col("copies")
    checked_df = _check_numeric_fields(packets).withColumn(
        "value", F.when(problem.isNull(), value)
    )
    counts_df = checkpoint(value_counts(checked_df, ["field", "problem"]))
    categories = {
        "no_value": problem == "no_value",
        "not_finite": problem == "not_finite",
        "out_of_range": problem.isin("below", "above"),
        "in_range": problem.isNull(),
    }
    category_counts_df = counts_df.groupBy("field").agg(
        *(
            F.sum(F.when(condition, count)).alias(name)
            for name, condition in categories.items()
        )
    )

    in_range_df = counts_df.filter(problem.isNull()).withColumn("mass", value * count)
    mean = F.col("mass_total") / F.col("copies_total")
    sum_of_squares = F.sum(count * (value - mean) * (value - mean))
    stats_df = (
        with_cumulative_counts(in_range_df, ["field"], ["copies", "mass"])
        .groupBy("field")
        .agg(
            F.count("*").alias("distinct_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.max(mean).alias("mean_value"),
            median_from_counts().alias("median_value"),
            F.sqrt(F.try_divide(sum_of_squares, F.sum(count) - 1)).alias(
                "stddev_value"
            ),
        )
    )
    fields_df = packets.sparkSession.tvf.explode(F.lit(NUMERIC_COLUMNS)).toDF("field")
    return (
        fields_df.join(category_counts_df, "field", "left")
        .join(stats_df, "field", "left")
        .fillna(0, [*categories, "distinct_values"])
    )


def audit_satellite_ids(packets: DataFrame, satellites: DataFrame) -> DataFrame:
    """Validate each observed satellite id against the id pattern and the fleet registry."""
    observed_df = packets.groupBy("satellite_id").agg(
        F.count_distinct("packet_id").alias("packet_count"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    registry_df = satellites.select("satellite_id", F.lit(True).alias("registered"))
    status = (
        F.when(F.isnull("satellite_id"), "no_value")
        .when(~field_is_valid(FIELD_BY_NAME["satellite_id"]), "bad_pattern")
        .when(F.col("registered"), "registered")
        .otherwise("unregistered")
    )
    return observed_df.join(registry_df, "satellite_id", "left").select(
        "satellite_id",
        status.alias("status"),
        "packet_count",
        "first_received",
        "last_received",
    )


def audit_operating_modes(packets: DataFrame) -> DataFrame:
    """Count distinct packets and satellites for each observed operating mode."""
    is_allowed = field_is_valid(FIELD_BY_NAME["operating_mode"]).eqNullSafe(True)
    return (
        packets.groupBy("operating_mode", "satellite_id")
        .agg(F.count_distinct("packet_id").alias("packets"))
        .groupBy("operating_mode")
        .agg(
            is_allowed.alias("allowed"),
            F.sum("packets").alias("packet_count"),
            F.count("satellite_id").alias("satellite_count"),
        )
    )


def arrival_latency(packets: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Compute exact latency percentiles and out-of-order counts per station and arrival day.

    Only valid, deduplicated packets are counted. A packet is out of order if its satellite has
    already delivered one with a later event time.
    """
    deduped_df = deduplicate_valid_packets(packets, as_of).select(
        *EVENT_KEYS, *ARRIVAL_ORDER, "station_id"
    )
    running_max_df = with_running_aggregate(
        checkpoint(deduped_df),
        F.max,
        ["timestamp"],
        keys=["satellite_id"],
        order=ARRIVAL_ORDER,
        bucket=time_block(packets, "received_at"),
    )
    group_keys = ["station_id", "day"]
    delay_counts_df = running_max_df.groupBy(
        "station_id",
        utc_day("received_at").alias("day"),
        seconds_between("timestamp", "received_at").alias("value"),
    ).agg(
        F.count("*").alias("copies"),
        F.count_if(F.col("timestamp") < F.col("timestamp_so_far")).alias("overtaken"),
    )
    return (
        with_cumulative_counts(delay_counts_df, group_keys, ["copies", "overtaken"])
        .groupBy(*group_keys)
        .agg(
            F.max("copies_total").alias("packet_count"),
            F.max("overtaken_total").alias("out_of_order"),
            percentile_from_counts(50).alias("p50_delay"),
            percentile_from_counts(95).alias("p95_delay"),
            F.max("value").alias("max_delay"),
        )
    )


def build_event_sketches(packets: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of valid events per station and arrival day."""
    return (
        packets.filter(record_is_valid(as_of))
        .groupBy("station_id", utc_day("received_at").alias("day"))
        .agg(
            F.count("*").alias("valid_rows"),
            F.hll_sketch_agg(F.xxhash64(*EVENT_KEYS), _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_events(sketches: DataFrame) -> DataFrame:
    """Estimate distinct events per station-day, station and fleet from `build_event_sketches`."""
    grain = (
        F.when(F.grouping("station_id") == 1, "fleet")
        .when(F.grouping("day") == 1, "station")
        .otherwise("station_day")
    )
    return (
        sketches.rollup("station_id", "day")
        .agg(
            grain.alias("grain"),
            F.sum("valid_rows").alias("valid_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_events"),
        )
        .select("grain", "station_id", "day", "valid_rows", "distinct_events")
    )


def _check_numeric_fields(packets: DataFrame) -> DataFrame:
    """Unpivot to one row per packet and numeric field, with its bounds and ``problem``, if any."""
    bounds = {name: FIELD_BY_NAME[name].bounds for name in NUMERIC_COLUMNS}
    field_rows = stack_rows(
        {"field": name, "value": F.col(name), "low": low, "high": high}
        for name, (low, high) in bounds.items()
    )
    deduped_df = packets.select("packet_id", *NUMERIC_COLUMNS).dropDuplicates(
        ["packet_id"]
    )
    return deduped_df.select("packet_id", field_rows).withColumn(
        "problem", _classify_range_violation(F.col("value"))
    )


def _classify_range_violation(value: Column) -> Column:
    return (
        F.when(value.isNull(), "no_value")
        .when(F.isnan(value) | (F.abs(value) == float("inf")), "not_finite")
        .when(value < F.col("low"), "below")
        .when(value > F.col("high"), "above")
    )
