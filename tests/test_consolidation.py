"""Tests for consolidating all channels into one history. The invalid rows are synthetic."""

from skysieve.jobs.consolidation import consolidate_history, reconcile
from tests.builders import (
    at,
    create_dataframe,
    line,
    make_raw_line_rows,
    make_packet,
    record,
)
from tests.comparison import assert_rows

TABLES = ("telemetry", "raw_lines", "packets", "corrections")


def change(correction_id, change_type, seconds, **overrides):
    metadata = {
        "correction_id": correction_id,
        "issued_at": at(0),
        "change_type": change_type,
    }
    return metadata | record(seconds, **overrides)


def test_applies_source_precedence_flags_conflicts_and_quarantines_invalid_rows(
    spark, store
):
    source_rows = [
        [record(0, latitude=0.0), record(1), record(2), record(3)],
        make_raw_line_rows(
            [
                line(0, latitude=-0.0),
                line(1, latitude=1),
                line(4),
                line(4, latitude=2),
                "{",
            ]
        ),
        [
            make_packet(1, 2, latitude=3.0),
            make_packet(2, 4),
            make_packet(3, 5),
            *[make_packet(4, latitude=None)] * 2,
        ],
        [
            change(1, "DELETE", 2),
            change(2, "UPSERT", 2, latitude=4.0),
            change(3, "DELETE", 3),
            change(4, "UPSERT", 6),
            change(5, "PATCH", 0),
        ],
    ]
    expected = [
        (at(0), 0.0, "stored", 2, False),
        (at(1), 12.5, "stored", 2, True),
        (at(2), 4.0, "correction", 2, True),
        (at(4), 12.5, "feed", 2, False),
        (at(5), 12.5, "downlink", 1, False),
        (at(6), 12.5, "correction", 0, False),
    ]
    columns = ["timestamp", "latitude", "origin", "channels", "disputed"]
    for _ in range(2):
        history_df = consolidate_history(
            store,
            *(create_dataframe(spark, *source) for source in zip(TABLES, source_rows))
        )
        assert_rows(history_df.select(*columns), expected)
        assert_rows(
            store.table("set_aside").read().select("source", "reason_code"),
            [
                ("feed", "malformed_json"),
                ("downlink", "bad_type"),
                ("correction", "bad_enum"),
            ],
        )
    assert "battery_health" in history_df.columns

    after_empty_run_df = consolidate_history(
        store, *(create_dataframe(spark, table, []) for table in TABLES)
    )
    assert_rows(after_empty_run_df.select(*columns), expected)


def test_reconcile_uses_single_shuffle(spark):
    records_df = create_dataframe(spark, "telemetry", [record()])
    history_df = reconcile(
        *[records_df] * 3,
        create_dataframe(spark, "corrections", [change(1, "DELETE", 0)])
    )
    assert (
        history_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
