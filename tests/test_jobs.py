"""Tests for batch job idempotency and crash recovery. Invalid lines are synthetic test data."""

import json
from pathlib import Path

import pytest

from skysieve import cli
from skysieve.jobs import corrections, publish, replay, retention
from skysieve.jobs.ingest import LineCounts, ingest
from skysieve.operators.fleet import with_health_labels
from skysieve.plans.storage import quarantine_replay
from skysieve.schema import FEED_ORDER, FIELD_NAMES
from skysieve.sources.store import NotLoadedError
from tests.builders import (
    at,
    create_dataframe,
    line,
    read_rows,
    record,
    write_feed,
    write_table,
)
from tests.comparison import assert_rows
from tests.line_rules import RecordValidationError, parse_record
from tests.stops import stopped_before_commit

SECONDS_PER_DAY = 86_400


def stored(store):
    return store.telemetry.read().select(*FIELD_NAMES)


def dataset(store):
    return store.spark.read.parquet(store.dataset_path).select(*FIELD_NAMES)


def correction(correction_id, issued_seconds, change_type, seconds=0, **overrides):
    metadata = {
        "correction_id": correction_id,
        "issued_at": at(issued_seconds),
        "change_type": change_type,
    }
    return metadata | record(seconds, **overrides)


def test_ingest_keeps_first_valid_line_per_event_across_files(spark, tmp_path):
    duplicate_line = line(timestamp="2025-03-01T09:00:00+09:00", latitude=3.0)
    write_feed(tmp_path / "b.jsonl", [duplicate_line, line(60), "{oops"])
    write_feed(
        tmp_path / "a.jsonl",
        [line(latitude=200), "", line(latitude=1), line(latitude=2)],
    )
    feed = ingest(spark, tmp_path)
    assert_rows(
        feed.records().select(*FEED_ORDER, "timestamp", "latitude"),
        [("a.jsonl", 3, at(0), 1.0), ("b.jsonl", 2, at(60), 12.5)],
    )
    assert_rows(
        feed.rejected().select(*FEED_ORDER, "reason_code"),
        [("a.jsonl", 1, "out_of_range"), ("b.jsonl", 3, "malformed_json")],
    )
    assert feed.counts() == LineCounts(received=6, valid=2, invalid=2, duplicates=2)


def test_load_is_idempotent_and_invalid_feed_preserves_published_data(
    spark, store, tmp_path
):
    anomalous_readings = {"cpu_temperature": 95.0, "signal_strength_db": -130.0}
    good_feed = write_feed(
        tmp_path / "good.jsonl", [line(), line(), "[]", line(60, **anomalous_readings)]
    )
    assert publish.status(spark, store.folder) == publish.StoreStatus(False, None)
    with pytest.raises(NotLoadedError):
        publish.analyze(spark, store.folder)

    expected = publish.LoadReport(
        LineCounts(4, 2, 1, 1), True, 2, 2, dict.fromkeys(anomalous_readings, 1)
    )
    for _ in range(2):
        assert publish.ingest_and_publish(spark, good_feed, store.folder) == expected
    bad_feed = write_feed(tmp_path / "bad.jsonl", ["{}", ""])
    assert publish.ingest_and_publish(
        spark, bad_feed, store.folder
    ).lines == LineCounts(1, 0, 1, 0)

    for published_df in (stored(store), dataset(store)):
        assert_rows(published_df, [record(), record(60, **anomalous_readings)])
    assert_rows(
        store.quarantine.read().select(*FEED_ORDER, "raw"), [("good.jsonl", 3, "[]")]
    )
    assert_rows(store.table("refused_lines").read().select("raw"), [("{}",)])
    assert_rows(
        publish.analyze(spark, store.folder, ""), [("SAT-001", 2, 8.0, 95.0, 1)]
    )
    assert_rows(publish.analyze(spark, store.folder, "sat-001"), [])


def test_interrupted_load_recovers_from_storage(spark, store, tmp_path):
    publish.publish_records(store, create_dataframe(spark, "telemetry", [record(0)]))
    feed = write_feed(tmp_path / "feed.jsonl", [line(1), line(2)])
    with stopped_before_commit("telemetry"):
        publish.ingest_and_publish(spark, feed, store.folder)
    assert_rows(stored(store), [record(0)])

    Path(feed).unlink()
    for _ in range(2):
        publish.finish_load(store)
    assert store.telemetry.snapshot().version == 2
    for published_df in (stored(store), dataset(store)):
        assert_rows(published_df, [record(1), record(2)])


def test_partially_written_dataset_is_restored_from_table(spark, store):
    publish.publish_records(store, create_dataframe(spark, "telemetry", [record(0)]))
    create_dataframe(spark, "telemetry", [record(9)]).write.mode("overwrite").parquet(
        store.dataset_path
    )
    publish.finish_load(store)
    assert_rows(dataset(store), [record(0)])


def test_corrections_are_idempotent_and_stale_updates_are_ignored(spark, store):
    publish.publish_records(
        store,
        create_dataframe(
            spark, "telemetry", [record(0), record(1), record(SECONDS_PER_DAY)]
        ),
    )
    newer_batch = [
        correction(1, 20, "UPSERT", 0, cpu_temperature=95.0),
        correction(2, 20, "DELETE", 1),
        correction(3, 30, "UPSERT", 0, latitude=91.0),
        correction(4, 30, "PATCH", 0),
    ]
    older_batch = [correction(5, 10, "DELETE", 0), correction(6, 10, "UPSERT", 1)]
    for batch in (newer_batch, newer_batch, older_batch):
        corrections.apply_corrections(
            store, create_dataframe(spark, "corrections", batch)
        )
    assert_rows(
        store.telemetry.read().select("timestamp", "thermal_status", "correction_id"),
        [(at(0), "CRITICAL", 1), (at(SECONDS_PER_DAY), "NOMINAL", None)],
    )
    assert_rows(
        store.table("unusable_corrections")
        .read()
        .select("correction_id", "reason_field"),
        [(3, "latitude"), (4, "change_type")],
    )


def test_summary_refresh_recomputes_maxima_and_drops_empty_days(spark, store):
    records = [
        record(0, cpu_temperature=99.0),
        record(1),
        record(SECONDS_PER_DAY),
        record(2, "SAT-002"),
    ]
    publish.publish_records(store, create_dataframe(spark, "telemetry", records))
    corrections.build_daily_summary(store)
    deletions = [
        correction(1, 0, "DELETE", 0),
        correction(2, 0, "DELETE", SECONDS_PER_DAY),
    ]
    changes = corrections.apply_corrections(
        store, create_dataframe(spark, "corrections", deletions)
    )
    for _ in range(2):
        corrections.refresh_daily_summary(store, changes)
    assert_rows(
        corrections.get_daily_summary_table(store).read().drop("day"),
        [("SAT-001", 1, 8.0, 41.0, 0, True), ("SAT-002", 1, 8.0, 41.0, 0, False)],
    )


def test_stale_summary_is_rebuilt_after_missed_load(spark, store):
    publish.publish_records(store, create_dataframe(spark, "telemetry", [record(0)]))
    corrections.build_daily_summary(store)
    publish.publish_records(
        store,
        create_dataframe(
            spark,
            "telemetry",
            [record(SECONDS_PER_DAY, "SAT-002"), record(SECONDS_PER_DAY)],
        ),
    )
    deletion_df = create_dataframe(
        spark, "corrections", [correction(1, 0, "DELETE", SECONDS_PER_DAY)]
    )
    corrections.refresh_daily_summary(
        store, corrections.apply_corrections(store, deletion_df)
    )
    summary_df = corrections.get_daily_summary_table(store).read()
    assert_rows(summary_df.select("satellite_id"), [("SAT-002",)])


def compute_expected_replay_outcomes(lines):
    def parse_event_key(raw_line, repair):
        try:
            parsed = parse_record(raw_line, repair)
        except RecordValidationError:
            return None
        return parsed["satellite_id"], parsed["timestamp"]

    seen_keys = {parse_event_key(row["raw"], repair=False) for row in lines}
    for source_file, line_number, raw_line in sorted(
        tuple(row.values()) for row in lines
    ):
        if raw_line.strip() and not parse_event_key(raw_line, repair=False):
            event_key = parse_event_key(raw_line, repair=True)
            outcome = (
                "rejected"
                if not event_key
                else "duplicate" if event_key in seen_keys else "recovered"
            )
            seen_keys.add(event_key)
            yield source_file, line_number, outcome, *(event_key or (None, None))


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_replay_outcomes_match_python_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = compute_expected_replay_outcomes(read_rows(data_dir, "raw_lines"))
    assert_rows(quarantine_replay(spark, data_dir), expected)


def test_retrying_interrupted_replay_adds_each_record_once(spark, store, tmp_path):
    unrepairable_line = line(2, operating_mode="safe", latitude=91)
    raw_lines = [
        line(0, note=1, latitude=5.0),
        line(0),
        line(1, satellite_id=" sat-001"),
        unrepairable_line,
    ]
    publish.ingest_and_publish(
        spark, write_feed(tmp_path / "a.jsonl", raw_lines), store.folder
    )
    with stopped_before_commit("quarantine"):
        replay.replay_quarantine(store)
    replay.replay_quarantine(store)
    assert_rows(stored(store), [record(0), record(1)])
    assert_rows(
        store.quarantine.read().select("reason_code", "raw"),
        [("bad_enum", unrepairable_line)],
    )


def test_retention_recovers_from_interruption_and_merges_late_records(spark, store):
    def read_archived_voltages():
        archive_df = retention.read_archive(store).filter("metric = 'battery_voltage'")
        return archive_df.drop("satellite_id", "metric")

    recent_records = [record(SECONDS_PER_DAY), record(8 * SECONDS_PER_DAY - 1e-6)]
    publish.publish_records(
        store,
        create_dataframe(
            spark, "telemetry", [record(SECONDS_PER_DAY - 1e-6), *recent_records]
        ),
    )
    with stopped_before_commit("telemetry"):
        retention.archive_old_records(store)
    assert stored(store).count() == 3
    assert [retention.archive_old_records(store) for _ in range(2)] == [
        ["2025-03-01"],
        [],
    ]
    assert_rows(
        read_archived_voltages(), [(at(SECONDS_PER_DAY - 3_600), 1, 8.0, 8.0, 8.0)]
    )

    late_record = record(SECONDS_PER_DAY - 9, battery_voltage=7.0)
    store.telemetry.append(
        with_health_labels(create_dataframe(spark, "telemetry", [late_record]))
    )
    retention.archive_old_records(store)
    assert_rows(
        read_archived_voltages(), [(at(SECONDS_PER_DAY - 3_600), 2, 7.0, 7.5, 8.0)]
    )
    assert_rows(stored(store), recent_records)


def test_cli_runs_workflow_end_to_end(spark, tmp_path, capsys):
    def run_cli(*args):
        exit_code = cli.main(["--data-dir", str(tmp_path), *map(str, args)])
        return exit_code, json.loads(capsys.readouterr().out or "null")

    assert run_cli("status") == run_cli("analyze") == (cli.EXIT_BAD_REQUEST, None)
    assert run_cli("ingest", tmp_path / "absent") == (cli.EXIT_BAD_REQUEST, None)
    assert run_cli("generate", "--satellites", 0) == (cli.EXIT_BAD_REQUEST, None)
    assert (
        run_cli("ingest", write_feed(tmp_path / "empty", []))[0]
        == cli.EXIT_NOTHING_PUBLISHED
    )

    assert run_cli("generate", "--records", 500)[1]["lines"] == 500
    exit_code, report = run_cli("ingest", tmp_path / "raw")
    valid_count = report["lines"]["valid"]
    assert (exit_code, report["lines"]["received"], run_cli("recover")[1]["rows"]) == (
        0,
        500,
        valid_count,
    )
    assert (
        sum(row["telemetry_count"] for row in run_cli("analyze")[1]["fleet"])
        == valid_count
    )
    assert run_cli("replay") == (0, {"rejected": report["lines"]["invalid"]})

    write_feed(tmp_path / "inbox" / "a.jsonl", [line(0), line(1)])
    assert run_cli("ingest-new", tmp_path / "inbox")[1]["rows"] == valid_count + 2
    write_table(tmp_path / "fixes.parquet", "corrections", [correction(1, 0, "DELETE")])
    assert run_cli("correct", tmp_path / "fixes.parquet") == (
        0,
        {"corrected_events": 1},
    )
    assert run_cli("archive") == (0, {"archived_days": ["2025-02-12"]})
    assert run_cli("status")[1]["rows"] == 1
