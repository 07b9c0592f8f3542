"""Pure Python reference implementation of record validation, used to verify the Spark version."""

import json
import re
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

from skysieve.plans.settings import AS_OF
from skysieve.schema import FIELD_NAMES, FIELDS, Field

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
ISO_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d(?P<time>[Tt ]\d\d:\d\d(:\d\d(\.\d+)?)?([Zz]|[+-]\d\d:?[0-5]\d)?)?",
    re.ASCII,
)


class RecordValidationError(Exception):
    """Raised with the field name and error code of a line's first validation failure."""


def parse_record(text: str, repair: bool = False) -> dict:
    """Parse a non-blank line into a typed record, or raise `RecordValidationError`."""
    try:
        parsed = json.loads(
            text.strip(),
            parse_float=_parse_decimal,
            parse_int=_parse_decimal,
            parse_constant=int,
        )
    except ValueError:
        raise RecordValidationError(None, "malformed_json") from None
    if not isinstance(parsed, dict):
        raise RecordValidationError(None, "not_object")
    record = {}
    for field in FIELDS:
        if field.name not in parsed:
            raise RecordValidationError(field.name, "missing")
        parse_field = (
            _number
            if field.bounds
            else (
                _parse_timestamp_field
                if field.name == "timestamp"
                else _parse_string_field
            )
        )
        record[field.name] = parse_field(field, parsed[field.name], repair)
    for key in parsed:
        if key not in FIELD_NAMES and not repair:
            raise RecordValidationError(key, "unknown_field")
    return record


def _parse_decimal(number: str) -> Decimal:
    """Parse plain decimals at full precision. Scientific notation may overflow like a double."""
    return Decimal(repr(float(number)) if "e" in number.lower() else number)


def _parse_string_field(field: Field, value: object, repair: bool) -> str:
    if repair and isinstance(value, str):
        value = value.strip().encode().upper().decode()
    if field.allowed:
        if value not in field.allowed:
            raise RecordValidationError(field.name, "bad_enum")
    elif not isinstance(value, str):
        raise RecordValidationError(field.name, "bad_type")
    elif not (len(value) == 7 and value.startswith("SAT-") and value[4:].isdecimal()):
        raise RecordValidationError(field.name, "bad_pattern")
    return value


def _number(field: Field, value: object, repair: bool) -> float:
    if isinstance(value, str) and re.fullmatch(
        f"{DECIMAL_PATTERN}([eE][+-]?[0-9]+)?", value.strip()
    ):
        value = _parse_decimal(value.strip())
    if not isinstance(value, Decimal | bool):
        raise RecordValidationError(field.name, "bad_type")
    if not field.bounds[0] <= float(value) <= field.bounds[1]:
        raise RecordValidationError(field.name, "out_of_range")
    return float(value)


def _parse_timestamp_field(field: Field, value: object, repair: bool) -> datetime:
    try:
        timestamp = _parse_timestamp(value, repair)
    except (ValueError, OverflowError):
        raise RecordValidationError(field.name, "bad_type") from None
    if timestamp.tzinfo is None:
        raise RecordValidationError(field.name, "naive_timestamp")
    if timestamp > AS_OF:
        raise RecordValidationError(field.name, "future_timestamp")
    return timestamp


def _parse_timestamp(value: object, repair: bool) -> datetime:
    if (
        isinstance(value, Decimal)
        or isinstance(value, str)
        and re.fullmatch(DECIMAL_PATTERN, value)
    ):
        epoch_time = Fraction(Decimal(value))
        micros = int(epoch_time * (1_000 if abs(epoch_time) > 2e10 else 1_000_000))
        return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=micros)
    iso_match = isinstance(value, str) and ISO_TIMESTAMP_PATTERN.fullmatch(value)
    if not iso_match:
        raise ValueError(value)
    timestamp = datetime.fromisoformat(value.upper())
    if timestamp.tzinfo is None:
        return (
            timestamp.replace(tzinfo=UTC) if repair and iso_match["time"] else timestamp
        )
    if abs(timestamp.utcoffset()) > timedelta(hours=18):
        raise ValueError(value)
    return timestamp.astimezone(UTC)
