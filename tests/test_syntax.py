"""Test the reported positions of JSON syntax errors. All malformed lines are synthetic."""

import json
import random

from pyspark.sql import functions as F

from skysieve.operators.syntax import syntax_errors
from skysieve.plans import feed
from tests.builders import create_dataframe, line, make_raw_line_rows, read_rows
from tests.comparison import assert_rows

SYNTAX_ERROR_CASES = {
    '{"a":1.}': (7, "unexpected"),
    '{"a":NaN}': (6, "unexpected"),
    '{"a":-Infinity}': (6, "unexpected"),
    '{"a":1,}': (8, "unexpected"),
    '{"a":[1}': (8, "unexpected"),
    '{"a" "b': (6, "unexpected"),
    '{"a":tru': (6, "unexpected"),
    '{"a":"b\tc': (8, "unexpected"),
    '{"a":"\\x"}': (7, "unexpected"),
    '{"a":"\\u12': (7, "unexpected"),
    "﻿{}": (1, "unexpected"),
    ' {"🛰":x} ': (6, "unexpected"),
    '{"a":"b': (6, "unclosed_string"),
    '{"a\\': (2, "unclosed_string"),
    '["\\u1234': (2, "unclosed_string"),
    '{"a" :': (7, "ends_early"),
    '{} "a': (4, "extra_data"),
    "01": (2, "extra_data"),
    "[" * 50_000: (50_001, "ends_early"),
    '[{"a":' * 5_000 + "1" + "}]" * 5_000 + "]": (40_002, "extra_data"),
    '["' + "\\n" * 100_000 + '",' + "9" * 5_000 + " 1]": (205_006, "unexpected"),
}


def locate_errors_with_stdlib(rows):
    """Locate errors with ``json.loads``, first invalidating the NaN and +/-Infinity literals it would accept."""
    for row in rows:
        text = row["raw"].strip().replace("NaN", "NaX").replace("Infinity", "Infinitx")
        try:
            json.loads(text or "0", parse_int=float)
        except json.JSONDecodeError as error:
            position = error.pos
            if "trailing comma" in error.msg:
                position = len(text) - len(text[position + 1 :].lstrip(" \t\r\n"))
            elif "escape" in error.msg:
                position = text.rindex("\\", 0, position + 1)
            error_type_by_prefix = {
                "Extra": "extra_data",
                "Unterminated": "unclosed_string",
            }
            default_error_type = "ends_early" if position == len(text) else "unexpected"
            error_type = error_type_by_prefix.get(
                error.msg.split()[0], default_error_type
            )
            yield row | {"error_position": position + 1, "problem": error_type}


def test_reports_position_for_each_error_type(spark):
    rows = make_raw_line_rows(
        [*SYNTAX_ERROR_CASES, "", " ", line(), "[1, {}]", '"text"']
    )
    expected = [
        ("a.jsonl", line_number, *error)
        for line_number, error in enumerate(SYNTAX_ERROR_CASES.values(), 1)
    ]
    assert_rows(syntax_errors(create_dataframe(spark, "raw_lines", rows)), expected)


def test_invalid_utf8_byte_is_reported_as_unexpected(spark):
    lines_df = create_dataframe(spark, "raw_lines", make_raw_line_rows([""]))
    corrupt_df = lines_df.withColumn("raw", F.lit(b'{"a":"b\xff"}').cast("string"))
    assert_rows(syntax_errors(corrupt_df), [("a.jsonl", 1, 8, "unexpected")])


def test_errors_in_fuzzed_lines_match_stdlib_decoder(spark):
    rng, fuzzed_lines = random.Random(7), []
    for _ in range(3_000):
        text = '{"a": [1, -2.5e3, {"b\\n": null}, []], "é": {"c": true, "d": "x\\"y"}, "e": {}}'
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(text))
            delete_count = rng.choice([0, 1, 1, 3, 99])
            text = (
                text[:position]
                + rng.choice(["", *'{}[]",:\\ \t0.e-x'])
                + text[position + delete_count :]
            )
        fuzzed_lines.append(text)
    rows = make_raw_line_rows(fuzzed_lines)
    assert_rows(
        syntax_errors(create_dataframe(spark, "raw_lines", rows)),
        locate_errors_with_stdlib(rows),
    )


def test_errors_in_sample_feed_match_stdlib_decoder(spark, sample_dir, empty_dir):
    expected = list(locate_errors_with_stdlib(read_rows(sample_dir, "raw_lines")))
    assert expected
    assert_rows(feed.syntax_errors(spark, sample_dir), expected)
    assert_rows(feed.syntax_errors(spark, empty_dir), [])
