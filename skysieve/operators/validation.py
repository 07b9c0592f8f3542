"""Validate raw lines against the record rules, producing typed records or rejection reasons."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysieve.functions.text import ascii_upper, strip
from skysieve.functions.validity import (
    REASON_COLUMNS,
    AsOf,
    fault,
    first_validation_error,
    unreadable_fault,
)
from skysieve.operators.parsing import (
    has_key,
    parse_lines,
    strip_lines,
    time_is_naive,
    unknown_keys,
    with_typed_fields,
)
from skysieve.primitives.shaping import prevent_filter_pushdown
from skysieve.schema import FIELD_NAMES, Field


def judge_lines(
    lines: DataFrame, as_of: AsOf = None, repair: bool = False
) -> DataFrame:
    """Validate the ``raw`` text of every line, in one pass and without a shuffle.

    Adds ``verdict`` ('blank', 'valid' or 'invalid'), the twelve fields where they could be
    parsed, and the first error of an invalid line as reason_field, reason_code and reason. Only
    invalid lines keep their stripped text. Other columns pass through.

    With ``repair``, common formatting errors are corrected: unknown keys, padding and lower case
    in the id and the mode, and a timestamp without an offset, which is interpreted as UTC.
    """
    typed = with_typed_fields(parse_lines(strip_lines(lines)))
    if repair:
        typed = _repair_fields(typed)
    typed = typed.withColumn("_naive", time_is_naive()).withColumn(
        "timestamp", F.when(~F.col("_naive"), F.col("timestamp"))
    )
    is_blank = F.col("raw") == ""
    is_invalid = F.isnotnull("_fault")
    validated = typed.withColumn(
        "_fault", F.when(~is_blank, _first_validation_error(as_of))
    ).select(
        *(name for name in lines.columns if name != "raw"),
        F.when(is_blank, "blank")
        .when(is_invalid, "invalid")
        .otherwise("valid")
        .alias("verdict"),
        *FIELD_NAMES,
        "_fault.*",
        F.when(is_invalid, F.make_valid_utf8("raw")).alias("raw"),
    )
    return prevent_filter_pushdown(validated)


def has_verdict(*verdicts: str) -> Column:
    """Check whether a validated line has one of the given verdicts."""
    return F.col("verdict").isin(*verdicts)


def valid_lines(validated: DataFrame) -> DataFrame:
    """Return valid lines as typed records with their source location, including retransmissions."""
    return validated.filter(has_verdict("valid")).drop(
        "verdict", *REASON_COLUMNS, "raw"
    )


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return invalid lines with their source location, first rejection reason and stripped text."""
    return validated.filter(has_verdict("invalid")).drop("verdict", *FIELD_NAMES)


def _repair_fields(typed: DataFrame) -> DataFrame:
    time_form = F.col("time_form")
    return typed.withColumns(
        {
            "keys": F.array_intersect("keys", F.lit(FIELD_NAMES)),
            "satellite_id": ascii_upper(strip(F.col("satellite_id"))),
            "operating_mode": ascii_upper(strip(F.col("operating_mode"))),
            "time_form": F.when(time_form == "local", "zoned").otherwise(time_form),
        }
    )


def _first_validation_error(as_of: AsOf) -> Column:
    """Return the first error, checking syntax, then each field in order, then unknown keys."""
    syntax = F.col("syntax")
    unknown_key = F.when(F.size("keys") > len(FIELD_NAMES), F.get(unknown_keys(), 0))
    return F.coalesce(
        F.when(
            syntax == "malformed_json",
            fault(None, "malformed_json", "not one JSON value"),
        ),
        F.when(
            syntax == "not_object", fault(None, "not_object", "JSON, but not an object")
        ),
        first_validation_error(as_of, _null_field_error),
        F.when(
            unknown_key.isNotNull(),
            fault(unknown_key, "unknown_field", "is not a record field"),
        ),
    )


@cache
def _null_field_error(field: Field) -> Column:
    reason = F.when(~has_key(field.name), fault(field.name, "missing", "is missing"))
    if field.name == "timestamp":
        reason = reason.when(
            F.col("_naive"), fault(field.name, "naive_timestamp", "has no offset")
        )
    return reason.otherwise(unreadable_fault(field))
