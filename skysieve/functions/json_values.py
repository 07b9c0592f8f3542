"""Conversion between typed fields and loosely typed JSON values stored as variants.

Values that cannot be converted become null; none of these expressions raises an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from skysieve.functions.text import strip
from skysieve.functions.times import MICROS_PER_SECOND

_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[Tt ]\d\d:\d\d(?::\d\d(?:\.\d++)?)?"
_UTC_OFFSET_PATTERN = r"(?:[Zz]|[+-]\d\d:?\d\d)"

# Unix timestamps with a larger absolute value are interpreted as milliseconds, not seconds.
_MAX_UNIX_SECONDS = 20_000_000_000

# Inclusive bounds of the years 1 to 9999, in Unix microseconds.
_UNIX_MICROS_RANGE = (
    -62_135_596_800 * MICROS_PER_SECOND,
    253_402_300_800 * MICROS_PER_SECOND - 1,
)

# Spark truncates JSON timestamps to milliseconds by default, which would change the event key.
JSON_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"}


def to_json_line(*fields: Column | str) -> Column:
    """Serialize fields to a compact JSON object in the given order, omitting nulls."""
    return F.to_json(F.struct(*fields), JSON_OPTIONS)


def get_json_type(value: Column) -> Column:
    """Return the type of a JSON value: string, number, boolean, null, array or object."""
    type_prefix = F.substring(F.schema_of_variant(value), 1, 3)
    return (
        F.when(type_prefix.isin("DEC", "BIG", "DOU"), "number")
        .when(type_prefix == "STR", "string")
        .when(type_prefix == "BOO", "boolean")
        .when(type_prefix == "VOI", "null")
        .when(type_prefix == "ARR", "array")
        .otherwise("object")
    )


def as_text(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(_is_string(value), value.try_cast("string"))


def as_number(value: Column) -> Column:
    """Cast a JSON number, boolean or ASCII decimal string to double.

    Strings are validated first because Spark's cast also accepts "7.8f", "NaN" and hexadecimals.
    """
    text = strip(value.try_cast("string"))
    is_decimal = _matches(text, rf"{_DECIMAL_PATTERN}(?:[eE][+-]?\d++)?")
    parsed_number = F.when(is_decimal, text.try_cast("double"))
    return F.when(_is_string(value), parsed_number).otherwise(value.try_cast("double"))


def time_form(value: Column) -> Column:
    """Detect the timestamp format of a JSON value.

    Returns 'zoned' (ISO 8601 with an offset), 'local' (no offset), 'date' (date only), 'unix'
    (a number or numeric string), or null if the format is not recognised.
    """
    text = value.try_cast("string")
    return (
        F.when(~_is_string(value), F.when(get_json_type(value) == "number", "unix"))
        .when(
            _matches(text, _DATE_PATTERN + _TIME_PATTERN + _UTC_OFFSET_PATTERN), "zoned"
        )
        .when(_matches(text, _DATE_PATTERN + _TIME_PATTERN), "local")
        .when(_matches(text, _DATE_PATTERN), "date")
        .when(_matches(text, _DECIMAL_PATTERN), "unix")
    )


def as_unix_micros(text: Column, time_format: Column) -> Column:
    """Parse a timestamp in the format detected by `time_form` into Unix microseconds.

    Extra precision is truncated. Timestamps without an offset are treated as UTC.
    """
    zoned_text = (
        F.when(time_format == "zoned", text)
        .when(time_format == "local", F.concat(text, F.lit("Z")))
        .when(time_format == "date", F.concat(text, F.lit("T00:00Z")))
    )
    # Spark's cast requires uppercase letters and a seconds field before the offset.
    has_seconds = F.substring(text, 17, 1) == ":"
    iso_text = F.when(has_seconds, zoned_text).otherwise(
        F.overlay(zoned_text, F.lit(":00"), 17, 0)
    )
    iso_micros = F.unix_micros(F.upper(iso_text).try_cast(TimestampType()))
    return F.when(time_format == "unix", _parse_unix_micros(text)).otherwise(iso_micros)


def micros_to_timestamp(unix_micros: Column) -> Column:
    """Convert Unix microseconds to a timestamp, or null if outside the years 1 to 9999."""
    return F.when(
        unix_micros.between(*_UNIX_MICROS_RANGE), F.timestamp_micros(unix_micros)
    )


def _parse_unix_micros(text: Column) -> Column:
    # Decimals preserve microsecond precision. Truncate extra digits so the cast cannot round up.
    unix_time = F.regexp_replace(text, r"(\.\d{12})\d+\z", "$1").try_cast(
        "decimal(28,12)"
    )
    micros_per_unit = F.when(F.abs(unix_time) > _MAX_UNIX_SECONDS, 1_000).otherwise(
        MICROS_PER_SECOND
    )
    return (unix_time * micros_per_unit.cast("decimal(7,0)")).try_cast("long")


def _is_string(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
