"""Tests for physical plan properties that determine whether a query scales."""

import re

import pytest
from pyspark.sql import functions as F

from skysieve.jobs.generate import generate_feed_lines
from skysieve.operators.dedup import deduplicate_valid_packets
from skysieve.operators.validation import judge_lines, valid_lines
from skysieve.plans import anomalies, fleet, packets, series, statistics, synthetic
from skysieve.primitives import joins
from skysieve.primitives.blocks import compute_block_widths
from skysieve.primitives.joins import join_as_of, join_lookup
from skysieve.primitives.running import with_global_index, with_cumulative_counts
from skysieve.session import BLOCK_SECONDS, BROADCAST_ROWS, setting
from skysieve.sources.tables import read_table
from tests.builders import at, create_dataframe, record
from tests.comparison import assert_rows


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with setting(spark, "spark.sql.maxMetadataStringLength", 10_000):
            df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_satellite_summary_pushes_down_filter_and_prunes_columns(
    spark, small_dir, plan_of
):
    plan = plan_of(fleet.satellite_summary(spark, small_dir))
    assert "EqualTo(satellite_id,SAT-042)" in plan
    assert re.search("ReadSchema: struct<(.*)>", plan)[1].count(":") == 4


def test_anomaly_detection_pushes_down_filters_and_avoids_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(anomalies.threshold_anomalies(spark, small_dir))
    assert "GreaterThan(cpu_temperature,85.0)" in plan and count_shuffles(plan) == 0
    assert count_shuffles(plan_of(anomalies.profile_anomalies(spark, small_dir))) == 0


def test_lines_are_parsed_once_in_jvm_despite_downstream_filters(
    spark, small_dir, plan_of
):
    valid_df = valid_lines(judge_lines(read_table(spark, small_dir, "raw_lines")))
    plan = plan_of(valid_df.filter("latitude > 0 AND longitude > 0"))
    from_json_calls = re.findall(r"from_json\((\w+\(\w+)", plan)
    assert from_json_calls.count("StructField(items") == 1 and len(
        set(from_json_calls)
    ) == len(from_json_calls)
    assert count_shuffles(plan) == 0 and "Python" not in plan


def test_feed_generation_avoids_shuffle(spark, plan_of):
    assert count_shuffles(plan_of(generate_feed_lines(spark))) == 0


def test_packets_are_partially_deduplicated_before_shuffle(spark, small_dir, plan_of):
    plan = plan_of(deduplicate_valid_packets(read_table(spark, small_dir, "packets")))
    assert re.search("WindowGroupLimit .*Partial", plan) and count_shuffles(plan) == 1


@pytest.mark.parametrize(
    "query",
    [anomalies.custom_detector, series.resample_grid, statistics.rolling_outliers],
)
def test_window_queries_shuffle_once_by_satellite_and_time(
    spark, small_dir, plan_of, query
):
    plan = plan_of(query(spark, small_dir))
    assert count_shuffles(plan) == 1
    assert re.search(r"hashpartitioning\(satellite_id#\d+, _(block|period)#", plan)


def test_lookup_join_salts_hot_key_when_too_large_to_broadcast(spark):
    facts_df = create_dataframe(spark, "telemetry", map(record, range(4_000)))
    lookup_df = facts_df.groupBy("satellite_id").count()
    with (
        setting(spark, BROADCAST_ROWS, 0),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        joined_df = join_lookup(facts_df, lookup_df, ["satellite_id"])
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 4_000 and max(partition_sizes) < 1_000


@pytest.mark.parametrize("few_changes, is_shuffled", [(2, False), (1, True)])
def test_as_of_join_strategies_return_same_rows(
    spark, plan_of, few_changes, is_shuffled
):
    facts_df = create_dataframe(
        spark, "telemetry", map(record, [9, 10, 89_999, 90_000])
    ).drop("latitude")
    changes_df = create_dataframe(
        spark, "telemetry", [record(10, latitude=1.0), record(90_000, latitude=None)]
    )
    joined_df = join_as_of(
        facts_df,
        changes_df.select("satellite_id", "timestamp", "latitude"),
        few_changes,
    )
    assert (count_shuffles(plan_of(joined_df)) > 0) == is_shuffled
    assert_rows(
        joined_df.select("timestamp", "latitude"),
        [(at(9), None), (at(10), 1.0), (at(89_999), 1.0), (at(90_000), None)],
    )


def test_burst_reduces_block_width_only_for_affected_satellite(spark):
    burst = [record(tenths / 10) for tenths in range(4_000)]
    telemetry_df = create_dataframe(
        spark, "telemetry", [*burst, record(-60), record(0, "SAT-002")]
    )
    widths = [
        compute_block_widths(telemetry_df, records_per_block=size)
        for size in (1, 100, 4_000, 10**6)
    ]
    assert [width.least for width in widths] == [1, 10, 400, 3_600]
    satellite_widths_df = telemetry_df.select(
        "satellite_id", widths[1].column()
    ).distinct()
    assert_rows(satellite_widths_df, [("SAT-001", 10), ("SAT-002", 3_600)])
    with setting(spark, BLOCK_SECONDS, 77):
        assert compute_block_widths(telemetry_df).least == 77


@pytest.mark.parametrize(
    "query", [series.smoothed_readings, statistics.rolling_outliers]
)
def test_narrow_blocks_avoid_repeated_list_aggregation(
    spark, small_dir, plan_of, query
):
    with setting(spark, BLOCK_SECONDS, 10):
        assert "collect_list" not in plan_of(query(spark, small_dir))


def test_duplicate_counting_avoids_sort_aggregate(spark, small_dir, plan_of):
    plan = plan_of(packets.dedup_first(spark, small_dir))
    assert "SortAggregate" not in plan and re.search("WindowGroupLimit .*Partial", plan)


def test_correlation_pairs_are_exploded_after_single_shuffle(spark, small_dir, plan_of):
    plan = plan_of(statistics.metric_correlations(spark, small_dir))
    assert count_shuffles(plan) == 1 and plan.rindex("Generate") < plan.index(
        "Exchange"
    )


def test_materialized_feed_is_not_regenerated(spark, small_dir, plan_of):
    assert "Range" not in plan_of(synthetic.generate_feed(spark, small_dir))


def test_lookup_join_salts_only_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEYS", 1)
    rows = [record(n, "SAT-002" if n % 4 else "SAT-001") for n in range(400)]
    facts_df = create_dataframe(spark, "telemetry", rows)
    with (
        setting(spark, BROADCAST_ROWS, 0),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        joined_df = join_lookup(
            facts_df, facts_df.select("satellite_id").distinct(), ["satellite_id"]
        )
        key_partitions_df = joined_df.select(
            "satellite_id", F.spark_partition_id()
        ).distinct()
        assert_rows(
            key_partitions_df.groupBy("satellite_id").count(),
            [("SAT-001", 1), ("SAT-002", 8)],
        )


def test_close_values_are_ranked_in_balanced_range_partitions(spark, plan_of):
    close_values_df = spark.range(4_000).select(
        (8 + F.col("id") / 1e9).alias("value"), "id"
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        ranked_df = with_cumulative_counts(
            close_values_df.withColumn("copies", F.lit(1)), []
        )
        assert ranked_df.filter("copies_so_far != id + 1").isEmpty()
        assert (
            max(
                n
                for _, n in ranked_df.groupBy(F.spark_partition_id()).count().collect()
            )
            < 2_500
        )
        indexed_df = with_global_index(close_values_df, [F.desc("value")])
    assert indexed_df.filter(
        "position != 3999 - id"
    ).isEmpty() and "Window" not in plan_of(indexed_df)


def test_read_around_pushes_down_batch_time_ranges(spark, store, plan_of):
    store.telemetry.replace(
        create_dataframe(spark, "telemetry", [record(600 * n) for n in range(500)])
    )
    batch = [record(600), record(1_200), record(90_000)]
    overlapping_df = store.telemetry.read_around(
        create_dataframe(spark, "telemetry", batch)
    )
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(timestamp", plan_of(overlapping_df)
    )
    assert_rows(overlapping_df, batch)
