"""Tests for ingesting an explicit list of files. Invalid lines are synthetic test data."""

import json

import pytest

from skysieve import cli
from skysieve.jobs.ingest import ingest, ingest_scan
from skysieve.jobs.publish import ingest_listed_files
from skysieve.schema import FEED_ORDER, FIELD_NAMES
from skysieve.sources.listed import find_files, scan_files
from tests.builders import line, record, write_feed
from tests.comparison import assert_rows, collect_rows

EDGE_CASE_FILE_NAMES = sorted(
    ["_a", ".b", "10:00:00_c", "d[1]", "e.gz", "f*", "%41 #?+", "{g,h}", "é"]
)


def test_ingest_treats_paths_literally_and_reports_every_file(spark, store, tmp_path):
    inbox = tmp_path / "in [%20] box"
    paths = [
        write_feed(inbox / name, [line(i), "", "{", line(99)])
        for i, name in enumerate(EDGE_CASE_FILE_NAMES)
    ]
    write_feed(inbox / "d1", [line(500)])
    empty_path = write_feed(inbox / "empty", [])
    missing_paths = [str(inbox / "d?"), str(inbox)]

    report_df = ingest_listed_files(
        spark, [*missing_paths, *paths, paths[0], empty_path], store.folder
    )
    expected = [(paths[0], True, 3, 2, 1, 0), (empty_path, True, 0, 0, 0, 0)]
    expected += [(path, True, 3, 1, 1, 1) for path in paths[1:]]
    expected += [(path, False, 0, 0, 0, 0) for path in missing_paths]
    assert_rows(report_df.drop("source_file"), expected)
    expected_records = [
        record(seconds) for seconds in [*range(len(EDGE_CASE_FILE_NAMES)), 99]
    ]
    assert_rows(store.telemetry.read().select(*FIELD_NAMES), expected_records)
    rejected_df = store.quarantine.read().select(*FEED_ORDER, "reason_code")
    assert_rows(rejected_df, [(path, 3, "malformed_json") for path in paths])

    assert not ingest_listed_files(spark, missing_paths[0], store.folder).first().found
    assert_rows(store.telemetry.read().select(*FIELD_NAMES), expected_records)


@pytest.mark.parametrize("range_bytes", [7, len(line()) + 1, 1 << 20])
def test_scan_matches_spark_reader_for_any_byte_range_size(
    spark, tmp_path, range_bytes
):
    content = (
        f"{line()}\n{line(1)}\r\n\n\n{line(2)}\r{line(3)}\n".encode() + b'"\xff"\n[]'
    )
    (tmp_path / "a").write_bytes(content)
    write_feed(tmp_path / "b", ["﻿" + line(4), line(5), ""])
    files = find_files(spark, [tmp_path / "a", f"file:{tmp_path}/b"])
    listed_feed = ingest_scan(scan_files(files, range_bytes))
    reference_feed = ingest(spark, tmp_path)
    assert_rows(
        listed_feed.records().drop("source_file"),
        collect_rows(reference_feed.records()),
    )
    assert_rows(
        listed_feed.rejected().drop("source_file"),
        collect_rows(reference_feed.rejected()),
    )


def test_cli_reports_missing_files(spark, store, tmp_path, capsys):
    paths = [write_feed(tmp_path / "_a.jsonl", [line(), line()]), "no such file"]
    assert cli.main(["--data-dir", store.folder, "ingest-files", *paths]) == 0
    assert json.loads(capsys.readouterr().out) == {
        "lines": {"received": 2, "valid": 1, "invalid": 0, "duplicates": 1},
        "published": True,
        "missing": paths[1:],
    }
    assert cli.main(["--data-dir", store.folder, "compact"]) == 0
    assert json.loads(capsys.readouterr().out)["days"] == []
