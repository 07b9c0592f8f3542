"""Tests that compaction changes the file layout without changing the records."""

import math
from collections import defaultdict
from itertools import pairwise

from skysieve.jobs.compaction import CompactionReport, compact_records, with_data_file
from skysieve.sources.store import Store
from tests.builders import create_dataframe, record
from tests.comparison import assert_rows, collect_rows
from tests.stops import stopped_before_commit

SECONDS_PER_DAY = 86_400
EMPTY_COMPACTION_REPORT = CompactionReport([], 0, 0)


def append_interleaved(table, rows, loads=3):
    for load_index in range(loads):
        table.append(
            create_dataframe(table.spark, "telemetry", rows[load_index::loads])
        )


def assert_compact(table, records_per_file):
    keys_by_file = defaultdict(list)
    file_sizes_by_day = defaultdict(list)
    for row in collect_rows(with_data_file(table.read())):
        keys_by_file[row["data_file"]].append((row["timestamp"], row["satellite_id"]))
    for keys in keys_by_file.values():
        assert keys == sorted(keys) and len(keys) <= 2 * records_per_file
        assert keys[0][0].date() == keys[-1][0].date()
        file_sizes_by_day[keys[0][0].date()].append(len(keys))
    assert all(
        earlier[-1] < later[0]
        for earlier, later in pairwise(sorted(keys_by_file.values()))
    )
    assert all(
        len(sizes) <= math.ceil(2 * sum(sizes) / records_per_file)
        for sizes in file_sizes_by_day.values()
    )


def test_compacts_partitions_into_sorted_files_and_skips_already_compact_ones(
    spark, store
):
    rows = [
        record(day * SECONDS_PER_DAY + s)
        for day, n in enumerate([9, 199, 201, 1500])
        for s in range(n)
    ]
    rows += [record(4 * SECONDS_PER_DAY, f"SAT-{number:03d}") for number in range(900)]
    table = store.telemetry
    append_interleaved(table, rows)
    table.append(create_dataframe(spark, "telemetry", [record(5 * SECONDS_PER_DAY)]))
    already_compact_folders = table.snapshot().folders["2025-03-06"]

    assert compact_records(table, 100) == CompactionReport(table.days()[:5], 15, 0)
    assert_rows(table.read(), [*rows, record(5 * SECONDS_PER_DAY)])
    assert_compact(table, 100)
    compacted_snapshot = table.snapshot()
    assert (
        compacted_snapshot.folders["2025-03-06"] == already_compact_folders
        and not table.unused_folders()
    )
    assert (
        compact_records(table, 100) == EMPTY_COMPACTION_REPORT
        and table.snapshot() == compacted_snapshot
    )

    table.append(create_dataframe(spark, "telemetry", [record(0.5)]))
    assert compact_records(table, 100) == CompactionReport(["2025-03-01"], 2, 0)


def test_each_task_sorts_at_most_one_day_partition(store):
    rows = [
        record(day * SECONDS_PER_DAY + seconds)
        for day in range(14)
        for seconds in range(2)
    ]
    table = store.telemetry
    append_interleaved(table, rows, loads=2)
    compact_records(table)
    assert_rows(table.read(), rows)
    # Spark output file names identify the task that wrote them: part-<task index>-...
    task_indices = [
        path.rpartition("/")[2].split("-")[1] for path in table.read().inputFiles()
    ]
    assert len(task_indices) == len(set(task_indices)) == 14


def test_files_sharing_boundary_timestamp_overlap_only_if_satellite_ranges_overlap(
    spark, store
):
    table = store.telemetry
    first_batch = [
        record(0, "SAT-009"),
        record(1, "SAT-001"),
        record(SECONDS_PER_DAY),
        record(SECONDS_PER_DAY + 1, "SAT-002"),
    ]
    second_batch = [
        record(1, "SAT-002"),
        record(2, "SAT-000"),
        record(SECONDS_PER_DAY + 1),
        record(SECONDS_PER_DAY + 2),
    ]
    for rows in (first_batch, second_batch):
        table.commit(
            table.stage(
                create_dataframe(spark, "telemetry", rows).coalesce(1), rebalance=False
            )
        )
    assert compact_records(table, 2) == CompactionReport(["2025-03-02"], 2, 0)
    assert_compact(table, 2)


def test_restart_after_crash_preserves_records_and_folders_from_other_runs(
    spark, store
):
    rows = [record(seconds) for seconds in range(12)]
    assert compact_records(store.telemetry) == EMPTY_COMPACTION_REPORT
    append_interleaved(store.telemetry, rows)
    pre_compaction_df = store.telemetry.read()
    with stopped_before_commit("telemetry"):
        compact_records(store.telemetry)
    assert_rows(store.telemetry.read(), rows)

    reopened_table = Store(spark, store.folder).telemetry
    assert compact_records(reopened_table) == CompactionReport(["2025-03-01"], 0, 3)
    assert_rows(reopened_table.read(), rows)
    assert_rows(pre_compaction_df, rows)
    assert len(reopened_table.unused_folders()) == 4
