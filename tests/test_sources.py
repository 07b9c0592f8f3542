"""Test file readers, file writers and stored tables."""

import gzip
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from skysieve.jobs.ingest import LineCounts, ingest
from skysieve.session import CHECKPOINT_DIR, scratch_folder, setting, shared_folder
from skysieve.sources.deliveries import (
    check_no_skipped_files,
    many_files_per_task,
    parts_folder,
)
from skysieve.sources.folders import Folder, temporary_folder
from skysieve.sources.jsonl import (
    number_lines,
    read_lines,
    scan_lines,
    compute_split_offsets,
    write_jsonl,
)
from skysieve.sources.parquet import saved, write_parquet
from skysieve.sources.store import EmptyLoadError, NotLoadedError, Store
from skysieve.sources.tables import read_table
from tests.builders import create_dataframe, line, read_rows, record, write_feed
from tests.comparison import assert_rows, collect_rows

SECONDS_PER_DAY = 86_400


def test_lines_are_numbered_and_stripped(spark, tmp_path):
    (tmp_path / "a b+c%41.jsonl").write_bytes(
        "one\r\n\r\n \u00a0\n\ttwo  2\u3000\none".encode()
    )
    (tmp_path / "packed.jsonl.gz").write_bytes(gzip.compress(b"\nzipped\n"))
    name = "a b+c%41.jsonl"
    assert_rows(
        read_lines(spark, tmp_path),
        [
            (name, 1, "one"),
            (name, 4, "two  2"),
            (name, 5, "one"),
            ("packed.jsonl.gz", 2, "zipped"),
        ],
    )


def test_line_numbers_are_independent_of_file_splits(spark, tmp_path):
    raw_lines = [
        f"{n} {'x' * (3 if n % 500 else 9_000)}" if n % 7 else "" for n in range(3_000)
    ]
    for name in "ab":
        write_feed(tmp_path / f"station {name}" / name, raw_lines)
    with setting(spark, "spark.sql.files.maxPartitionBytes", 4_096):
        assert scan_lines(spark, tmp_path).select("split_start").distinct().count() > 5
        lines_df = read_lines(spark, tmp_path)
    assert_rows(
        lines_df,
        [(name, n, raw) for name in "ab" for n, raw in enumerate(raw_lines, 1) if raw],
    )


def test_line_numbers_are_stable_across_task_retries(spark, tmp_path):
    @F.udf("string", useArrow=False)
    def fail_on_first_attempt(text):
        if text.endswith("99") and TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")
        return text

    path = write_feed(tmp_path / "a", map(str, range(1, 3_000)))
    with setting(spark, "spark.sql.files.maxPartitionBytes", 4_096):
        lines_df = saved(
            scan_lines(spark, path).withColumn("raw", fail_on_first_attempt("raw"))
        )
    expected = [("a", line_number, str(line_number)) for line_number in range(1, 3_000)]
    assert_rows(number_lines(lines_df, compute_split_offsets(lines_df)), expected)


@pytest.mark.parametrize(
    "name", ["feed[1].jsonl", "2025-03-14T10:00:00.jsonl", "{a,b}*.jsonl"]
)
def test_existing_file_is_read_by_literal_name(spark, tmp_path, name):
    path = write_feed(tmp_path / name, ["text"])
    assert_rows(read_lines(spark, tmp_path), [(name, 1, "text")])
    write_feed(tmp_path / "feed1.jsonl", ["other"])
    assert_rows(read_lines(spark, path), [(name, 1, "text")])


def test_nonexistent_path_is_treated_as_glob(spark, tmp_path):
    for name in ("a1", "a2", "b1"):
        write_feed(tmp_path / name, ["text"])
    assert_rows(
        read_lines(spark, tmp_path / "a?").select("source_file"), [("a1",), ("a2",)]
    )


@pytest.mark.parametrize("name", ["_b.jsonl", ".c.jsonl", "station/_d.jsonl"])
def test_hidden_data_file_raises_error_with_file_name(spark, tmp_path, name):
    for allowed_name in ("a.jsonl", "_SUCCESS", ".upload.tmp"):
        write_feed(tmp_path / allowed_name, [line()])
    assert ingest(spark, tmp_path).counts().received == 1
    for path in (write_feed(tmp_path / name, [line()]), tmp_path):
        with pytest.raises(ValueError, match=name):
            ingest(spark, path)


def test_hidden_file_check_avoids_per_file_jvm_calls(spark, tmp_path):
    for i in range(300):
        write_feed(tmp_path / f"10:{i}.jsonl", ["text"])
    write_feed(tmp_path / "station" / "10:00" / "a.jsonl", ["text"])
    client = spark.sparkContext._gateway._gateway_client
    with patch.object(
        client, "send_command", wraps=client.send_command
    ) as send_command_spy:
        check_no_skipped_files(spark, tmp_path)
    assert (
        0
        < sum(
            call.args[0].startswith("c\n") for call in send_command_spy.call_args_list
        )
        < 300
    )
    write_feed(tmp_path / "station" / "10:00" / "_b.jsonl", ["text"])
    with pytest.raises(ValueError, match="_b.jsonl"):
        check_no_skipped_files(spark, tmp_path)


def test_small_file_settings_respect_user_config_and_reset_on_exit(spark):
    key = "spark.sql.files.openCostInBytes"
    with setting(spark, key, "1m"), many_files_per_task(spark):
        assert spark.conf.get(key) == "1m"
    with many_files_per_task(spark):
        assert spark.conf.get(key) == "256k"
    assert spark.conf.get(key, None) is None


def test_parts_folder_is_read_as_single_file_with_arbitrary_name(spark, tmp_path):
    names = ["_b.jsonl", ".c.jsonl", "x.gz", "10:00 a+b%41/é[1]"]
    for name in names:
        write_feed(tmp_path / parts_folder(name) / "0", ["one", ""])
        write_feed(tmp_path / parts_folder(name) / "1", ["three"])
    expected = [
        (name, *numbered_line)
        for name in names
        for numbered_line in ((1, "one"), (3, "three"))
    ]
    assert_rows(read_lines(spark, tmp_path), expected)


def test_uncompressed_file_with_gz_extension_raises_error_with_file_name(
    spark, tmp_path
):
    with pytest.raises(Exception, match=r"x\.gz"):
        read_lines(spark, write_feed(tmp_path / "x.gz", [line()]))


def test_bare_carriage_return_terminates_line(spark, tmp_path):
    (tmp_path / "a").write_bytes(b"one\r\rthree\r\nfour\r")
    assert_rows(
        read_lines(spark, tmp_path),
        [("a", 1, "one"), ("a", 3, "three"), ("a", 4, "four")],
    )


def test_byte_order_mark_is_preserved_in_first_line(spark, tmp_path):
    bom_line = f"\ufeff {line()}"
    write_feed(tmp_path / "a.jsonl", [bom_line, *map(line, range(40))])
    write_feed(tmp_path / "b.jsonl", ["\ufeff", line(50) + "\r"])
    write_feed(tmp_path / "c.jsonl", [line(60) + "\r"] * 3)
    with setting(spark, "spark.sql.files.maxPartitionBytes", 4_096):
        feed = ingest(spark, tmp_path)
    assert feed.counts() == LineCounts(received=46, valid=42, invalid=2, duplicates=2)
    assert_rows(
        feed.rejected().select("source_file", "line_number", "reason_code", "raw"),
        [
            ("a.jsonl", 1, "malformed_json", bom_line),
            ("b.jsonl", 1, "malformed_json", "\ufeff"),
        ],
    )


def test_missing_file_raises_error_with_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere.jsonl"):
        read_lines(spark, tmp_path / "nowhere.jsonl")


def test_invalid_utf8_lines_are_quarantined(spark, tmp_path):
    # Synthetic corruption: an invalid byte inside a string and a truncated multibyte character at EOF.
    corrupt_line = line(1, note="@").encode().replace(b"@", b"\xff")
    (tmp_path / "a.jsonl").write_bytes(
        b"\n".join([line().encode(), corrupt_line, b" x\xe3\x80"])
    )
    feed = ingest(spark, tmp_path)
    assert feed.counts() == LineCounts(received=3, valid=1, invalid=2, duplicates=0)
    for row in collect_rows(feed.rejected()):
        assert row["reason_code"] == "malformed_json" and "\ufffd" in row["raw"]


def test_jsonl_export_round_trips_without_loss(spark, awkward_dir, tmp_path):
    records = read_rows(awkward_dir, "telemetry")
    path = tmp_path / "new" / "export"
    for _ in range(2):
        assert write_jsonl(read_table(spark, awkward_dir, "telemetry"), path) == len(
            records
        )
    feed = ingest(spark, path)
    assert feed.counts() == LineCounts(len(records), len(records), 0, 0)
    assert_rows(feed.bare_records(), records)


def test_write_parquet_is_idempotent_and_uses_utc_microsecond_timestamps(
    spark, tmp_path
):
    telemetry_df = create_dataframe(spark, "telemetry", [record(0.000001), record(1)])
    path = tmp_path / "a" / "b"
    assert [write_parquet(telemetry_df, path) for _ in range(2)] == [2, 2]
    assert pq.read_table(path).schema.field("timestamp").type == pa.timestamp(
        "us", "UTC"
    )


@pytest.mark.parametrize("write", [write_parquet, write_jsonl])
def test_writers_refuse_to_overwrite_unrelated_files(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write(create_dataframe(spark, "telemetry", [record()]), path)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_table_does_not_exist_before_first_load(store):
    assert not store.telemetry.exists()
    with pytest.raises(NotLoadedError):
        store.telemetry.read()


def test_failed_and_empty_loads_leave_table_unchanged(spark, store):
    old_df = create_dataframe(spark, "telemetry", [record(0), record(1)])
    new_df = create_dataframe(spark, "telemetry", [record(2)])
    assert store.telemetry.replace(old_df) == 2
    old_snapshot_df = store.telemetry.read()
    with pytest.raises(Exception, match="broken"):
        store.telemetry.replace(
            old_snapshot_df.filter(F.raise_error("broken").isNull())
        )
    with pytest.raises(EmptyLoadError):
        store.telemetry.replace(new_df.limit(0))
    assert_rows(
        Store(spark, store.folder).table("telemetry").read(), [record(0), record(1)]
    )

    assert store.telemetry.replace(new_df) == 1
    assert_rows(store.telemetry.read(), [record(2)])
    assert_rows(old_snapshot_df, [record(0), record(1)])


def test_only_selected_date_partitions_are_read_and_overwritten(spark, store):
    table = store.telemetry
    table.replace(
        create_dataframe(
            spark,
            "telemetry",
            [
                record(SECONDS_PER_DAY - 1e-6),
                record(SECONDS_PER_DAY),
                record(2 * SECONDS_PER_DAY),
            ],
        )
    )
    assert table.days("2025-03-02") == ["2025-03-02", "2025-03-03"]
    first_day_files = table.read(["2025-03-01"]).inputFiles()
    table.replace_days(
        ["2025-03-02", "2025-03-03"],
        create_dataframe(spark, "telemetry", [record(SECONDS_PER_DAY + 5)]),
    )
    assert_rows(
        table.read(), [record(SECONDS_PER_DAY - 1e-6), record(SECONDS_PER_DAY + 5)]
    )
    assert table.read(["2025-03-01"]).inputFiles() == first_day_files
    assert len(table.unused_folders()) == 2


def test_appends_support_schema_evolution_and_compaction(spark, store):
    table = store.telemetry
    table.append(create_dataframe(spark, "telemetry", [record(0)]), {"a": 1})
    table.append(
        create_dataframe(spark, "telemetry", [record(1)]).withColumn("tag", F.lit("x")),
        {"b": 2},
    )
    table.compact()
    assert len(table.read().inputFiles()) == 1
    assert table.snapshot().notes == {"a": 1, "b": 2}
    assert store.register_views() == ["telemetry"]
    assert_rows(spark.table("telemetry"), [record(0, tag=None), record(1, tag="x")])


def test_small_appends_are_compacted_incrementally(spark, store, monkeypatch):
    monkeypatch.setattr("skysieve.sources.store._PILE", 3)
    table, folder_counts = store.telemetry, []
    for i in range(10):
        table.append(create_dataframe(spark, "telemetry", [record(i)]))
        table.merge_piles()
        folder_counts.append(len(table.snapshot().folders["2025-03-01"]))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert_rows(table.read(), map(record, range(10)))


def test_setting_is_restored_after_last_overlapping_context_exits(spark):
    first_context = setting(spark, "test.key", "a")
    second_context = setting(spark, "test.key", "a")
    with ExitStack() as stack:
        with first_context:
            stack.enter_context(second_context)
        assert spark.conf.get("test.key") == "a"
    assert spark.conf.get("test.key", None) is None


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.create_text("a", "first é")
    with pytest.raises(FileExistsError):
        folder.create_text("a", "second")
    assert folder.read_text("a") == "first é"


def test_scratch_folder_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_DIR) in scratch_folder(spark, "test")
    with temporary_folder(spark) as uri:
        temp_dir = Path(uri.removeprefix("file:"))
        assert temp_dir.is_dir()
    assert not temp_dir.exists() and temp_dir.parent.is_dir()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=print
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
