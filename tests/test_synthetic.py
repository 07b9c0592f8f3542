"""Test synthetic record generation and fault injection."""

import math
from datetime import UTC, datetime, timedelta
from operator import itemgetter

import numpy as np
import pandas as pd
import pytest

from skysieve.jobs.generate import generate_feed_lines, generate_feed
from skysieve.jobs.ingest import LineCounts, ingest
from skysieve.operators import synthetic
from skysieve.operators.validation import judge_lines
from skysieve.schema import EVENT_KEYS, FIELD_NAMES
from skysieve.session import setting
from skysieve.sources.tables import read_table
from tests.builders import read_rows
from tests.comparison import assert_rows, collect_rows
from tests.line_rules import RecordValidationError, parse_record

INJECTORS = [
    synthetic.inject_anomalies,
    synthetic.inject_corruption,
    synthetic.inject_retransmissions,
]
REASON_BY_FAULT = {
    "missing": ("battery_voltage", "missing"),
    "latitude": ("latitude", "out_of_range"),
    "number": ("cpu_temperature", "bad_type"),
}


@pytest.fixture
def records(spark, sample_dir):
    return read_table(spark, sample_dir, "telemetry")


@pytest.fixture
def originals(sample_dir):
    return {
        itemgetter(*EVENT_KEYS)(row): row for row in read_rows(sample_dir, "telemetry")
    }


def assert_rate_matches_probability(outcomes, probability):
    outcomes = list(outcomes)
    stddev = math.sqrt(len(outcomes) * probability * (1 - probability))
    assert abs(sum(outcomes) - len(outcomes) * probability) <= 4 * stddev + 1


def test_clean_records_have_expected_layout_and_distributions(spark):
    records_pdf = pd.DataFrame(
        collect_rows(synthetic.synthetic_table(spark, 30_000, satellites=12))
    )
    assert list(records_pdf.row_index) == list(range(30_000))
    assert records_pdf.satellite_id[23] == "SAT-012"
    assert records_pdf.timestamp[24] == datetime(2025, 2, 12, tzinfo=UTC) + timedelta(
        minutes=2
    )

    records_pdf["noise"] = (
        records_pdf.battery_voltage
        - 8.25
        + 0.4 * (records_pdf.row_index // 12 % 1440) / 1440
    )
    ranges = {
        "noise": (-0.0805, 0.0805),
        "cpu_temperature": (28, 52),
        "longitude": (-179, 179),
    }
    for column, (low, high) in ranges.items():
        assert records_pdf[column].between(low, high).all()
        assert_rate_matches_probability(
            records_pdf[column] < low + (high - low) / 4, 0.25
        )
    assert (records_pdf.cpu_temperature == records_pdf.cpu_temperature.round(2)).all()
    assert_rate_matches_probability(records_pdf.angular_velocity > 0.18 + 0.08, 0.1587)
    assert_rate_matches_probability(records_pdf.operating_mode == "NOMINAL", 0.7)
    assert_rate_matches_probability(records_pdf.operating_mode == "MANEUVER", 0.03)
    random_values_pdf = records_pdf[
        [*ranges, "latitude", "attitude_error_deg", "angular_velocity"]
    ]
    assert np.allclose(random_values_pdf.corr(), np.eye(6), atol=0.03)


def test_feed_depends_on_seed_but_not_on_partitioning(spark):
    expected = collect_rows(generate_feed_lines(spark))
    with setting(spark, "spark.sql.leafNodeDefaultParallelism", 13):
        assert collect_rows(generate_feed_lines(spark)) == expected
    assert collect_rows(generate_feed_lines(spark, seed=42 + 365)) != expected


def test_ingest_detects_exactly_the_injected_faults(spark, tmp_path):
    settings = {"records": 4_000, "corruption_rate": 0.1, "retransmission_rate": 0.3}
    assert generate_feed(spark, tmp_path, **settings) == 4_000
    lines_pdf = pd.DataFrame(collect_rows(generate_feed_lines(spark, **settings)))
    output_text = "".join(path.read_text() for path in sorted(tmp_path.glob("part-*")))
    assert output_text.splitlines() == list(lines_pdf.raw)
    assert ((lines_pdf.raw == lines_pdf.raw.shift()) == lines_pdf.is_copy).all()

    feed = ingest(spark, tmp_path)
    valid_pdf = lines_pdf[lines_pdf.fault.isna()]
    duplicate_count = valid_pdf.is_copy.sum()
    assert feed.counts() == LineCounts(
        4_000, len(valid_pdf) - duplicate_count, 4_000 - len(valid_pdf), duplicate_count
    )
    assert_rows(
        feed.rejected().select("raw", "reason_field", "reason_code"),
        [
            (row.raw, *REASON_BY_FAULT[row.fault])
            for row in lines_pdf.itertuples()
            if row.fault
        ],
    )


def test_empty_feed_has_no_lines(spark, tmp_path):
    assert generate_feed(spark, tmp_path, records=0) == 0


@pytest.mark.parametrize(
    "settings",
    [
        {"satellites": 0},
        {"records": -1},
        {"anomaly_rate": 1.1},
        {"corruption_rate": math.nan},
    ],
)
def test_invalid_settings_are_rejected(spark, settings):
    with pytest.raises(ValueError):
        generate_feed_lines(spark, **settings)


@pytest.mark.parametrize("inject", INJECTORS)
def test_injection_ignores_row_order_and_validates_probability(records, inject):
    assert_rows(
        inject(records.repartition(5).orderBy("latitude")),
        collect_rows(inject(records)),
    )
    with pytest.raises(ValueError):
        inject(records, probability=-0.01)


def test_injected_anomaly_changes_one_field(records, originals):
    ranges = {
        "cpu_temperature": (86, 110),
        "signal_strength_db": (-145, -121),
        "attitude_error_deg": (8, 25),
    }
    rows = collect_rows(synthetic.inject_anomalies(records))
    for metric, (low, high) in ranges.items():
        assert_rate_matches_probability(
            (row["injected_metric"] == metric for row in rows), 0.01
        )
        assert all(
            low <= row[metric] <= high
            for row in rows
            if row["injected_metric"] == metric
        )
    for row in rows:
        original = originals[itemgetter(*EVENT_KEYS)(row)]
        assert {field for field in FIELD_NAMES if row[field] != original[field]} <= {
            row["injected_metric"]
        }


def test_line_is_valid_iff_no_corruption_was_injected(records, originals):
    rows = collect_rows(synthetic.inject_corruption(records))
    for fault in REASON_BY_FAULT:
        assert_rate_matches_probability(
            (row["fault"] == fault for row in rows), 0.01 / 3
        )
    for row in rows:
        try:
            assert (parse_record(row["raw"]), row["fault"]) == (
                originals[itemgetter(*EVENT_KEYS)(row)],
                None,
            )
        except RecordValidationError as error:
            assert error.args == REASON_BY_FAULT[row["fault"]]


@pytest.mark.parametrize("probability", [0, 0.01, 0.995, 1])
def test_retransmission_duplicates_most_recent_original_record(
    spark, small_dir, probability
):
    telemetry_df = read_table(spark, small_dir, "telemetry")
    sorted_originals = collect_rows(telemetry_df.orderBy("timestamp", "satellite_id"))
    result_df = synthetic.inject_retransmissions(telemetry_df, probability)
    rows = collect_rows(result_df.orderBy("row_index"))
    expected = None
    assert_rate_matches_probability((row["is_copy"] for row in rows), probability)
    for index, (row, original) in enumerate(zip(rows, sorted_originals, strict=True)):
        expected = expected if row.pop("is_copy") else original
        assert row == {"row_index": index, **expected}


def test_feed_has_no_invalid_ids_or_future_timestamps(spark):
    start = datetime(2025, 12, 31, 23, tzinfo=UTC)
    as_of = datetime(2026, 1, 1, tzinfo=UTC)
    lines_df = generate_feed_lines(
        spark, 2, 5_000, corruption_rate=0, start=start, as_of=as_of
    )
    assert judge_lines(lines_df, as_of).filter("verdict != 'valid'").isEmpty()
    with pytest.raises(ValueError, match="do not end by"):
        generate_feed_lines(spark, 2, 5_000, start=start, step_seconds=60, as_of=as_of)
    with pytest.raises(ValueError, match="999"):
        generate_feed_lines(spark, 1_200)
