"""Parse text lines into JSON objects and convert their values to typed fields.

Most lines take a fast path, flagged by the ``plain`` column: they have the twelve keys in schema
order, with values in the standard format. One regex matches these lines, and their fields are
extracted directly from the text. Only the remaining lines go through the JSON parser and lenient
type conversions, which are several times as expensive.

Large expressions are cached per process, since building each subexpression is a call into the JVM.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysieve.functions.json_outline import (
    STRICT_JSON_OPTIONS,
    is_json,
    extract_keys_and_values,
)
from skysieve.functions.json_values import (
    as_number,
    as_text,
    as_unix_micros,
    micros_to_timestamp,
    get_json_type,
    time_form,
)
from skysieve.functions.text import strip_line
from skysieve.primitives.shaping import prevent_filter_pushdown
from skysieve.schema import FIELD_NAMES, FIELDS, NUMERIC_COLUMNS, Field

_FAST_PATH_VALUE_PATTERNS = {
    "string": r'"[\w-]*+"',
    "timestamp": r'"2\d{3}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?+(?:Z|[+-]\d\d:\d\d)"',
    "double": r"-?+(?:[1-9]\d*+|0)(?:\.\d++)?+",
}
_FAST_PATH_ENTRY_PATTERNS = (
    f'"{field.name}": ?+{_FAST_PATH_VALUE_PATTERNS[field.data_type.simpleString()]}'
    for field in FIELDS
)
_FAST_PATH_LINE_PATTERN = rf"\A\{{{', ?+'.join(_FAST_PATH_ENTRY_PATTERNS)}\}}\z"

_WRAPPER_SCHEMA = "items array<map<string, variant>>, error string"


def strip_lines(lines: DataFrame) -> DataFrame:
    """Strip the ``raw`` text of each line; blank lines become empty."""
    return lines.withColumn("raw", strip_line(F.col("raw")))


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Strip each line and drop the empty ones."""
    return strip_lines(lines).filter(F.col("raw") != "")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse stripped lines as strict JSON, without raising on malformed input.

    Adds ``syntax`` ('object', 'not_object' or 'malformed_json') and, for objects, their ``keys``
    in source order, including duplicates. The added columns ``plain`` and ``values`` are
    used by `with_typed_fields` and `json_type_at`.
    """
    return _apply_column_steps(lines, _parsing_steps()).drop(
        "_parsed", "_entries", "_is_json", "_members"
    )


def parse_json_objects(lines: DataFrame) -> DataFrame:
    """Strip and parse lines, and keep those that are exactly one JSON object."""
    return prevent_filter_pushdown(parse_lines(strip_lines(lines))).filter(
        F.col("syntax") == "object"
    )


def with_typed_fields(parsed_df: DataFrame) -> DataFrame:
    """Add the twelve record fields, using null for missing or unconvertible values.

    Duplicate keys resolve to their last value. A timestamp without an offset is read as UTC, and
    the added column ``time_form`` indicates whether it had one.
    """
    for steps in _type_conversion_stages():
        parsed_df = prevent_filter_pushdown(
            _apply_column_steps(parsed_df, steps).drop(
                "_reversed", "_entries", "values"
            )
        )
    return parsed_df


def has_key(name: str) -> Column:
    """Return whether a parsed object contains the key, even if its value is null."""
    return F.array_contains("keys", name)


def unknown_keys() -> Column:
    """Return a parsed object's distinct keys that are not in the schema, in source order."""
    return F.array_except("keys", F.lit(FIELD_NAMES))


def json_type_at(index: Column) -> Column:
    """Return the JSON type name of the value at ``index`` in a parsed object."""
    fast_path_types = F.lit(
        ["number" if name in NUMERIC_COLUMNS else "string" for name in FIELD_NAMES]
    )
    return F.when(F.col("plain"), F.get(fast_path_types, index)).otherwise(
        get_json_type(F.get("values", index))
    )


def time_is_naive() -> Column:
    """Return whether an object has a parseable timestamp with no UTC offset."""
    return F.isnotnull("timestamp") & F.col("time_form").isin("local", "date")


def _apply_column_steps(df: DataFrame, steps: list[dict[str, Column]]) -> DataFrame:
    for columns in steps:
        df = df.withColumns(columns)
    return df


@cache
def _parsing_steps() -> list[dict[str, Column]]:
    # Spark's parsers ignore trailing data, so wrap the line in an array followed by a sentinel
    # derived from its hash. The sentinel is the second element only after exactly one value.
    raw = F.col("raw")
    is_fast_path = F.col("plain")
    items = F.col("_parsed.items")
    sentinel = F.xxhash64(raw).cast("string")
    needs_parser = ~is_fast_path & F.is_valid_utf8(raw)
    wrapped = F.concat(
        F.lit('{"items":['), raw, F.lit(',{"seal":"'), sentinel, F.lit('"}]}')
    )
    parsed = F.from_json(
        F.when(needs_parser & raw.startswith("{"), wrapped),
        _WRAPPER_SCHEMA,
        STRICT_JSON_OPTIONS,
    )
    sentinel_matches = F.isnull("_parsed.error") & (
        F.get(items, 1)["seal"].try_cast("string") == sentinel
    )
    entries = F.col("_entries")
    members = F.col("_members")
    keys = F.filter(members, lambda _, index: index % 2 == 0).cast("array<string>")
    values = F.filter(members, lambda _, index: index % 2 == 1)
    syntax = F.when(F.isnotnull("keys"), "object").when(F.col("_is_json"), "not_object")
    return [
        {"plain": raw.rlike(_FAST_PATH_LINE_PATTERN)},
        {"_parsed": parsed},
        {"_entries": F.when(sentinel_matches, F.get(items, 0))},
        {"_is_json": F.when(needs_parser & entries.isNull(), is_json(raw))},
        {
            "_members": F.when(
                F.col("_is_json") & raw.startswith("{"), extract_keys_and_values(raw)
            )
        },
        {
            "keys": F.coalesce(
                F.when(is_fast_path, F.lit(FIELD_NAMES)), F.map_keys(entries), keys
            ),
            "values": F.coalesce(F.map_values(entries), values),
        },
        {"syntax": syntax.otherwise("malformed_json")},
    ]


@cache
def _type_conversion_stages() -> list[list[dict[str, Column]]]:
    """Build the stages that select field values, convert their types and fill in fast-path rows."""
    is_fast_path = F.col("plain")
    timestamp = F.col("timestamp")
    last_values = {
        name: F.get(
            "values", F.size("keys") - F.array_position("_reversed", name).cast("int")
        )
        for name in FIELD_NAMES
    }
    fast_path_values = {
        field.name: _extract_fast_path_value(index, field)
        for index, field in enumerate(FIELDS)
    }
    fast_path_values["time_form"] = F.when(is_fast_path, "zoned")
    return [
        [{"_reversed": F.when(~is_fast_path, F.reverse("keys"))}, last_values],
        [
            {
                "time_form": time_form(timestamp),
                "timestamp": timestamp.try_cast("string"),
            },
            {"timestamp": as_unix_micros(timestamp, F.col("time_form"))},
            {"timestamp": micros_to_timestamp(timestamp)},
            {name: as_text(F.col(name)) for name in ("satellite_id", "operating_mode")},
        ],
        [{name: as_number(F.col(name)) for name in NUMERIC_COLUMNS}],
        [
            {"_entries": F.when(is_fast_path, F.split("raw", ","))},
            {name: F.coalesce(value, name) for name, value in fast_path_values.items()},
        ],
    ]


def _extract_fast_path_value(index: int, field: Field) -> Column:
    entry = F.get("_entries", index)
    if index == len(FIELDS) - 1:
        entry = F.substring_index(entry, "}", 1)
    if field.name in NUMERIC_COLUMNS:
        return F.substring_index(entry, ":", -1).cast("double")
    return F.substring_index(F.substring_index(entry, '"', -2), '"', 1).try_cast(
        field.data_type
    )
