"""Record validation rules as column expressions over the twelve typed fields."""

from collections.abc import Callable
from datetime import datetime
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from skysieve.functions.times import to_timestamp_column
from skysieve.schema import FIELDS, Field

REASON_COLUMNS = ["reason_field", "reason_code", "reason"]

# Cutoff after which a timestamp is considered to be in the future; None means the current time.
AsOf = datetime | Column | None


def field_is_valid(field: Field, as_of: AsOf = None) -> Column:
    """Check a field against its validation rule. Evaluates to null if the value is null."""
    if field.name == "timestamp":
        return F.col(field.name) <= to_timestamp_column(as_of)
    return _passes_static_rule(field)


def record_is_valid(as_of: AsOf = None) -> Column:
    """Check all twelve fields. True for a valid record, and false or null otherwise.

    The expression is a plain conjunction, so it supports predicate pushdown to the Parquet scan.
    """
    return reduce(and_, (field_is_valid(field, as_of) for field in FIELDS))


def fault(field: Column | str | None, code: str, message: str) -> Column:
    """Build a validation error struct with the fields in `REASON_COLUMNS`."""
    field_name = F.lit(field).cast("string")
    return F.struct(
        field_name.alias("reason_field"),
        F.lit(code).alias("reason_code"),
        F.concat_ws(": ", field_name, F.lit(message)).alias("reason"),
    )


@cache
def unreadable_fault(field: Field) -> Column:
    """Build the validation error for a field that is null or has the wrong type."""
    if field.allowed:
        return _build_rule_error(field)
    return fault(
        field.name, "bad_type", f"is not a readable {field.data_type.simpleString()}"
    )


def first_validation_error(
    as_of: AsOf = None, build_null_error: Callable[[Field], Column] = unreadable_fault
) -> Column:
    """Return the error struct for the first invalid field in schema order, or null if all pass.

    Callers that know why a field is null can pass ``build_null_error`` to report that reason.
    """
    return F.coalesce(
        *(
            F.when(F.isnull(field.name), build_null_error(field)).when(
                ~field_is_valid(field, as_of), _build_rule_error(field)
            )
            for field in FIELDS
        )
    )


@cache
def _passes_static_rule(field: Field) -> Column:
    value = F.col(field.name)
    if field.bounds:
        # Spark orders NaN above every number, so it fails the upper bound.
        return value.between(*field.bounds)
    return value.rlike(field.pattern) if field.pattern else value.isin(*field.allowed)


@cache
def _build_rule_error(field: Field) -> Column:
    if field.bounds:
        low, high = field.bounds
        return fault(field.name, "out_of_range", f"is outside {low:g} to {high:g}")
    if field.pattern:
        return fault(field.name, "bad_pattern", "is not SAT- followed by three digits")
    if field.allowed:
        return fault(
            field.name, "bad_enum", f"is not one of {', '.join(field.allowed)}"
        )
    return fault(field.name, "future_timestamp", "lies in the future")
