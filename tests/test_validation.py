"""Tests for record validation rules. All lines, including the corrupt ones, are synthetic."""

from datetime import UTC, datetime, timedelta
from random import Random

import pytest

from skysieve.operators.validation import judge_lines, rejected_lines, valid_lines
from skysieve.plans.settings import AS_OF
from skysieve.schema import FIELD_NAMES
from tests.awkward import make_edge_case_lines
from tests.builders import at, create_dataframe, line, make_raw_line_rows, read_rows
from tests.comparison import collect_rows
from tests.line_rules import RecordValidationError, parse_record


def judged(spark, lines, as_of=AS_OF, repair=False):
    return judge_lines(
        create_dataframe(spark, "raw_lines", make_raw_line_rows(lines)), as_of, repair
    )


def assert_agrees_with_plain_python(spark, lines, repair=False):
    results = collect_rows(judged(spark, lines, repair=repair).orderBy("line_number"))
    for text, result in zip(lines, results, strict=True):
        try:
            expected = (
                {"verdict": "valid", **parse_record(text, repair)}
                if text.strip()
                else {}
            )
        except RecordValidationError as error:
            field, code = error.args
            reason = {"reason_field": field, "reason_code": code}
            expected = {"verdict": "invalid", "raw": text.strip(), **reason}
        expected.setdefault("verdict", "blank")
        assert {name: result[name] for name in expected} == expected, text


def corrupt_text(text, rng):
    for _ in range(rng.randint(1, 2)):
        position = rng.randrange(len(text) + 1)
        inserted = rng.choice(
            ["", "", *'{}[]",:.-+eE019Zz \t\\é', "null", '"x":1,', "]}"]
        )
        text = text[:position] + inserted + text[position + rng.choice([0, 1, 1, 3]) :]
    return text


@pytest.mark.parametrize("repair", [False, True])
def test_edge_case_lines_match_python_reference(spark, repair):
    assert_agrees_with_plain_python(spark, make_edge_case_lines(), repair)


def test_fuzzed_lines_match_python_reference(spark):
    rng = Random(1)
    lines = [text for text in make_edge_case_lines() if len(text) < 1_000]
    assert_agrees_with_plain_python(
        spark, [corrupt_text(text, rng) for text in lines * 60]
    )


def test_json_exceeding_spark_parser_limits_matches_python_reference(spark):
    nested_json = "[" * 1_100 + '{"a":"]"}' + "]" * 1_100
    long_number = line(battery_voltage="@").replace('"@"', "7." + "3" * 1_200)
    lines = [
        nested_json,
        f'{{"latitude":{nested_json},{line()[1:]}',
        f'{line()[:-1]},"latitude":{nested_json}}}',
    ]
    lines += [
        line(**{"k:" * 30_000: 1}),
        long_number,
        long_number.replace(":", " :", 1),
    ]
    lines += ["1" * 1_200, '{"a":{"b":1,"b":2}}', '1,"whole":true']
    corrupted_lines = [
        mutated
        for text in lines
        for mutated in (text[:-1], text + "]", text.replace('"', "", 1))
    ]
    assert_agrees_with_plain_python(spark, lines + corrupted_lines)
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_sample_lines_match_python_reference(spark, sample_dir):
    sample_rows = read_rows(sample_dir, "raw_lines")
    assert_agrees_with_plain_python(spark, [row["raw"] for row in sample_rows])


def test_reports_only_first_error_in_field_order(spark):
    cases = {
        '{"satellite_id":"nope"}': ("satellite_id", "bad_pattern"),
        line(latitude=91, operating_mode=None): ("operating_mode", "bad_enum"),
        line(without=["longitude"], cpu_temperature="hot"): (
            "cpu_temperature",
            "bad_type",
        ),
        line(timestamp="2999-01-01T00:00:00"): ("timestamp", "naive_timestamp"),
        line(zeta=1, alpha=2): ("zeta", "unknown_field"),
        line(zeta=1, longitude=181): ("longitude", "out_of_range"),
        f"{line()} x": (None, "malformed_json"),
        "[1]": (None, "not_object"),
    }
    rejected = collect_rows(rejected_lines(judged(spark, cases)))
    assert {
        row["raw"]: (row["reason_field"], row["reason_code"]) for row in rejected
    } == cases
    for row in rejected:
        assert row["reason_field"] is None or row["reason"].startswith(
            f"{row['reason_field']}: "
        )


def test_supported_timestamp_formats_parse_to_same_instant(spark):
    timestamps = [
        "2025-03-01T09:00+09:00",
        "2025-02-28 20:30:00.0000009-0330",
        "2025-03-01t00:00z",
    ]
    timestamps += [1740787200, "1740787200.0", 1740787200000]
    records = collect_rows(
        valid_lines(judged(spark, [line(timestamp=ts) for ts in timestamps]))
    )
    assert [row["timestamp"] for row in records] == [at(0)] * len(timestamps)
    assert list(records[0]) == ["source_file", "line_number", *FIELD_NAMES]


def test_as_of_defaults_to_current_time(spark):
    now = datetime.now(UTC)
    lines = [
        line(timestamp=now - timedelta(minutes=1)),
        line(timestamp=now + timedelta(hours=1)),
    ]
    results = collect_rows(judged(spark, lines, as_of=None).orderBy("line_number"))
    assert [row["reason_code"] for row in results] == [None, "future_timestamp"]


def test_rejects_timezone_naive_as_of(spark):
    with pytest.raises(ValueError, match="time zone"):
        judged(spark, [], as_of=datetime(2026, 1, 1))
