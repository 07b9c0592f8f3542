"""Test streaming jobs across interruptions and restarts. All invalid input is synthetic."""

import os
from itertools import batched
from operator import itemgetter

import pytest

from skysieve.operators.dedup import deduplicate_valid_packets
from skysieve.operators.fleet import with_health_labels
from skysieve.operators.safety import safe_mode_responses, thermal_alarms
from skysieve.plans.settings import AS_OF
from skysieve.schema import ARRIVAL_ORDER, EVENT_KEYS, FEED_ORDER
from skysieve.session import setting
from skysieve.sources.store import Store
from skysieve.sources.tables import read_table, stream_table
from skysieve.streaming import downlink, feed, records
from skysieve.streaming.trusted import TrustedBatch, is_late
from tests.builders import (
    at,
    create_dataframe,
    line,
    make_packet,
    read_rows,
    record,
    write_feed,
    write_table,
)
from tests.comparison import assert_rows, collect_rows
from tests.stops import stopped_before_commit


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Run a job once per input batch, optionally interrupting the last run before a table commit and restarting it."""

    def run_batches(
        start_query, batches, source="packets", stop_before_commit=None, **options
    ):
        for batch_number, rows in enumerate(batches, start=1):
            write_table(tmp_path / "inbox" / f"{batch_number}.parquet", source, rows)
            stream_df = stream_table(spark, tmp_path / "inbox", source)
            if stop_before_commit and batch_number == len(batches):
                with stopped_before_commit(stop_before_commit):
                    start_query(stream_df, store, **options).awaitTermination()
            start_query(stream_df, store, **options).awaitTermination()

    return run_batches


def test_files_are_ingested_exactly_once_after_interrupted_run(spark, store, tmp_path):
    input_dir = tmp_path / "inbox"
    store.telemetry.replace(
        with_health_labels(create_dataframe(spark, "telemetry", [record(0)]))
    )
    write_feed(input_dir / "a.jsonl", [line(0, latitude=1.0), "", line(1), "{"])
    feed.ingest_new_files(spark, input_dir, store.folder)
    write_feed(
        input_dir / "b.jsonl", ["{", line(1, latitude=1.0), line(-9e8), line(-9e8)]
    )
    with stopped_before_commit("telemetry"):
        feed.ingest_new_files(spark, input_dir, store.folder)
    for _ in range(2):
        feed.ingest_new_files(spark, input_dir, store.folder)

    assert_rows(
        store.telemetry.read().select("timestamp", "latitude", *FEED_ORDER),
        [
            (at(0), 12.5, None, None),
            (at(1), 12.5, "a.jsonl", 3),
            (at(-9e8), 12.5, "b.jsonl", 3),
        ],
    )
    assert_rows(
        store.quarantine.read().select(*FEED_ORDER), [("a.jsonl", 4), ("b.jsonl", 1)]
    )
    assert_rows(
        store.table("ingest_batches").read(), [(0, 3, 1, 1, 1), (1, 4, 1, 1, 2)]
    )
    assert_rows(
        store.table("loaded_files").read(), [("a.jsonl", 4, 0), ("b.jsonl", 4, 1)]
    )


def test_ingest_lists_and_reads_multiple_small_files_per_task(
    spark, store, tmp_path, monkeypatch
):
    num_files = 40 * max(spark.sparkContext.defaultParallelism, 8)
    for i in range(num_files):
        write_feed(tmp_path / "inbox" / f"{i}.jsonl", [line(i)])
    original_start_ingest = feed.start_ingest
    queries = []

    def start_and_capture_query(*args):
        queries.append(original_start_ingest(*args))
        return queries[-1]

    monkeypatch.setattr(feed, "start_ingest", start_and_capture_query)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "16m"):
        feed.ingest_new_files(spark, tmp_path / "inbox", store.folder)
    assert store.telemetry.read().count() == num_files
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(queries[0].runId))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) <= num_files / 10


def test_running_query_ingests_new_files_on_arrival(store, tmp_path):
    write_feed(tmp_path / "inbox" / "a.jsonl", [line(0)])
    query = feed.start_ingest(
        store, tmp_path / "inbox", every="1 second", max_files_per_batch=1
    )
    try:
        query.processAllAvailable()
        write_feed(tmp_path / "b.jsonl", [line(0), line(1)])
        (tmp_path / "b.jsonl").rename(tmp_path / "inbox" / "b.jsonl")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        store.telemetry.read().select(*FEED_ORDER), [("a.jsonl", 1), ("b.jsonl", 2)]
    )


def test_changed_checkpoint_location_is_rejected_without_data_loss(
    spark, store, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    write_feed(input_dir / "a.jsonl", [line(0)])
    feed.ingest_new_files(spark, input_dir, store.folder)
    write_feed(input_dir / "b.jsonl", ["\ufeff" + line(3), line(1), line(2)])
    with monkeypatch.context() as scoped_patch:
        scoped_patch.setattr(
            Store, "progress_path", lambda _, job: f"{tmp_path}/new/{job}"
        )
        with pytest.raises(Exception, match="another progress folder"):
            feed.ingest_new_files(spark, input_dir, store.folder)
    feed.ingest_new_files(spark, input_dir, store.folder)
    assert_rows(
        store.telemetry.read().select("timestamp"), [(at(n),) for n in range(3)]
    )


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_deduplication_prefers_first_file_by_name_for_any_batch_size(
    store, tmp_path, files_per_batch
):
    write_feed(tmp_path / "inbox" / "a.jsonl", [line(0), "{"])
    os.utime(
        write_feed(tmp_path / "inbox" / "b.jsonl", [line(0), line(1), "{"]), (0, 0)
    )
    with stopped_before_commit("telemetry"):
        query = feed.start_ingest(
            store, tmp_path / "inbox", max_files_per_batch=files_per_batch
        )
        query.awaitTermination()
    feed.start_ingest(
        store, tmp_path / "inbox", max_files_per_batch=2
    ).awaitTermination()
    assert_rows(
        store.telemetry.read().select(*FEED_ORDER), [("a.jsonl", 1), ("b.jsonl", 2)]
    )
    assert_rows(
        store.quarantine.read().select(*FEED_ORDER), [("a.jsonl", 2), ("b.jsonl", 3)]
    )


def test_fleet_summary_aggregates_across_batches(deliver, store):
    first_batch = [record(0, battery_voltage=7.0004), record(1, battery_voltage=7.0004)]
    second_batch = [record(-5, battery_voltage=7.001, signal_strength_db=-106.0)]
    deliver(
        records.start_fleet_summary,
        [first_batch, second_batch],
        "telemetry",
        stop_before_commit="fleet_summary",
    )
    assert_rows(store.table("fleet_summary").read(), [("SAT-001", 3, 7.001, 41.0, 1)])


def test_late_record_merges_sessions_across_midnight(deliver, store):
    batches = [
        [record(-200), record(200), record(500)],
        [record(0, signal_strength_db=-110.0)],
    ]
    deliver(
        records.start_reporting_sessions,
        batches,
        "telemetry",
        stop_before_commit="reporting_sessions",
    )
    assert_rows(
        store.table("reporting_sessions").read().drop("satellite_id"),
        [(at(-200), at(200), 3, -110.0, 1), (at(500), at(500), 1, -72.0, 0)],
    )


def test_late_record_rewrites_only_affected_date_partition(spark, store, tmp_path):
    history = [
        record(86_400 * day, satellite_id)
        for day in range(5)
        for satellite_id in ("SAT-001", "SAT-002")
    ]
    partition_folders = []
    for batch_number, rows in enumerate([history, [record(86_460, "SAT-002")]]):
        write_table(tmp_path / "inbox" / f"{batch_number}.parquet", "telemetry", rows)
        stream_df = stream_table(spark, tmp_path / "inbox", "telemetry")
        records.start_reporting_sessions(stream_df, store).awaitTermination()
        partition_folders.append(store.table("reporting_sessions").snapshot().folders)
    assert [
        day
        for day in partition_folders[0]
        if partition_folders[0][day] != partition_folders[1][day]
    ] == ["2025-03-02"]


def test_anomalies_are_deduplicated_within_and_across_batches(deliver, store):
    high_temp = {"cpu_temperature": 95.0}
    first_batch = [
        make_packet(2, 0, **high_temp),
        make_packet(1, 0),
        make_packet(3, 60, **high_temp),
        make_packet(3, 60, **high_temp),
    ]
    second_batch = [
        make_packet(4, 60, 9e5, **high_temp),
        make_packet(5, 0, 9e5, **high_temp),
        make_packet(6, 30, 9e5, **high_temp),
    ]
    deliver(
        downlink.start_anomalies,
        [first_batch, second_batch],
        stop_before_commit="anomalies_packets",
    )
    assert_rows(store.table("anomalies").read().select("packet_id"), [(3,), (6,)])
    assert store.table("anomalies_packets").read().columns == EVENT_KEYS


def test_windows_aggregate_across_batches_and_late_packets_are_stored_separately(
    deliver, store
):
    first_batch = [make_packet(1, 899)]
    second_batch = [
        make_packet(2, 900, 7_200, battery_voltage=7.0),
        make_packet(3, 901, 7_200.000001),
    ]
    deliver(
        downlink.start_window_health,
        [first_batch, second_batch],
        stop_before_commit="window_health_packets",
    )
    assert_rows(
        store.table("window_health")
        .read()
        .select("window_start", "avg_battery_voltage"),
        [
            (at(-2_700), 8.0),
            (at(-1_800), 7.5),
            (at(-900), 7.5),
            (at(0), 7.5),
            (at(900), 7.0),
        ],
    )
    assert_rows(store.table("late_packets").read().select("packet_id"), [(3,)])


def test_latest_status_ignores_stale_duplicate_and_future_dated_packets(deliver, store):
    first_batch = [
        make_packet(2, 60),
        make_packet(1, 60),
        make_packet(3, 0, satellite_id="SAT-002"),
    ]
    second_batch = [
        make_packet(0, 60, 500),
        make_packet(4, 0, 600),
        make_packet(5, 9e9, 0),
    ]
    deliver(
        downlink.start_latest_status,
        [first_batch, second_batch],
        stop_before_commit="latest_status",
    )
    assert_rows(store.table("latest_status").read().select("packet_id"), [(1,), (3,)])


def test_station_quality_does_not_double_count_after_restart(deliver, store):
    invalid_packet = make_packet(2, 0, latitude=None)
    late_packet = make_packet(4, -9_000, 9_100)
    batches = [
        [make_packet(1), make_packet(1), invalid_packet],
        [invalid_packet, make_packet(3, 0, 70), late_packet],
    ]
    deliver(
        downlink.start_quality_monitor,
        batches,
        stop_before_commit="station_quality_packets",
    )
    assert_rows(
        store.table("station_quality").read(), [("north", at(0), 6, 2, 2, 2, 1)]
    )


def test_open_alarm_spans_batches_and_is_split_by_out_of_order_packet(deliver, store):
    def make_temperature_packet(seconds, temperature, delay=0):
        return make_packet(seconds, seconds, delay, cpu_temperature=temperature)

    batches = [
        [
            make_temperature_packet(0, 85.0),
            make_temperature_packet(10, 99.0),
            make_temperature_packet(20, 75.0),
        ],
        [
            make_temperature_packet(40, 80.0),
            make_temperature_packet(50, 86.0),
            make_temperature_packet(60, 80.0),
        ],
        [
            make_temperature_packet(30, 74.9, delay=600),
            make_temperature_packet(55, 20.0, delay=7_201),
        ],
    ]
    deliver(
        downlink.start_thermal_alarms,
        batches,
        stop_before_commit="thermal_alarms_packets",
    )
    assert_rows(
        store.table("thermal_alarms").read().drop("satellite_id"),
        [(at(10), at(30), 2, 99.0), (at(50), None, 2, 86.0)],
    )


def test_week_old_open_alarm_reprocesses_only_last_two_hours(
    deliver, store, monkeypatch
):
    def make_temperature_packet(hour, temperature):
        return make_packet(int(2 * hour), 3_600 * hour, 0, cpu_temperature=temperature)

    def on_time_since_spy(batch, start):
        processed_counts.append(original_on_time_since(batch, start).count())
        alarms_before_batch.append(collect_rows(table.read()) if table.exists() else [])
        return original_on_time_since(batch, start)

    processed_counts = []
    alarms_before_batch = []
    original_on_time_since = TrustedBatch.on_time_since
    monkeypatch.setattr(TrustedBatch, "on_time_since", on_time_since_spy)
    table = store.table("thermal_alarms")
    week_packets = [
        make_temperature_packet(hour, 99.0 if hour == 5 else 86.0)
        for hour in range(168)
    ]
    # The last packet was received on time but is processed out of arrival order.
    deliver(
        downlink.start_thermal_alarms,
        [
            week_packets,
            [make_temperature_packet(168, 80.0)],
            [make_temperature_packet(2.5, 20.0)],
        ],
    )
    assert processed_counts == [168, 4, 170]
    assert [
        (row["records"], row["peak_temperature"]) for row in alarms_before_batch[2]
    ] == [(169, 99.0)]
    expected = [(at(0), at(9_000), 3, 86.0), (at(10_800), None, 166, 99.0)]
    assert_rows(table.read().drop("satellite_id"), expected)


@pytest.mark.parametrize(
    "start, operator",
    [
        (downlink.start_thermal_alarms, thermal_alarms),
        (downlink.start_safe_mode_responses, safe_mode_responses),
    ],
)
def test_streaming_output_matches_batch_output(
    spark, deliver, store, awkward_dir, start, operator
):
    packets = sorted(read_rows(awkward_dir, "packets"), key=itemgetter(*ARRIVAL_ORDER))
    deliver(start, list(batched(packets, 330)), as_of=AS_OF)
    on_time_df = deduplicate_valid_packets(
        read_table(spark, awkward_dir, "packets"), AS_OF
    ).filter(~is_late())
    expected = collect_rows(operator(on_time_df))
    assert len(expected) > 20
    assert_rows(store.table(operator.__name__).read(), expected)
