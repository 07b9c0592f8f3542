"""Fallback parsing for JSON that may be well formed but that Spark cannot parse into variants.

This covers JSON nested a thousand levels deep, very long keys or numbers, and duplicate keys in
nested objects. Validation only needs the type of a nested value, so its contents can be dropped.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_UNLIMITED_JSON_OPTIONS = STRICT_JSON_OPTIONS | dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], "2000000000"
)

# Matches the well-formed prefix of a JSON string, excluding the closing quote.
UNCLOSED_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_STRING_PATTERN = f'{UNCLOSED_STRING_PATTERN}"'


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one strict JSON value, of any size or depth.

    String literals are validated and emptied first. The result is then embedded twice in a probe
    document. Only a single value is valid both as a field value and inside an array, so the
    parser reaches the final key only in that case.
    """
    stripped_json = F.regexp_replace(text, rf'\G([^"]*+){_STRING_PATTERN}', '$1""')
    probe_json = F.format_string(
        '{"once":%1$s,"twice":[%1$s],"whole":true}', stripped_json
    )
    parsed = F.from_json(
        probe_json, "whole boolean, error string", _UNLIMITED_JSON_OPTIONS
    )
    return parsed == F.struct(F.lit(True), F.lit(None).cast("string"))


def extract_keys_and_values(text: Column) -> Column:
    """Return a well-formed object as alternating keys and values, with nested values emptied."""

    def consume_token(acc: Column, token: Column) -> Column:
        depth_delta = (
            F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        )
        depth = acc["depth"] + depth_delta
        appended_text = F.concat(
            acc["text"], F.when(token == ":", ",").otherwise(token)
        )
        is_top_level = F.least(depth, acc["depth"]) == 1
        return _build_outline_state(
            depth, F.when(is_top_level, appended_text).otherwise(acc["text"])
        )

    tokens = F.regexp_extract_all(
        text, F.lit(rf'{_STRING_PATTERN}|[^"\[\]{{}}:]++|.'), 0
    )
    members = F.aggregate(
        tokens, _build_outline_state(F.lit(0), F.lit("[")), consume_token
    )["text"]
    return F.from_json(
        F.concat(members, F.lit("]")), "array<variant>", _UNLIMITED_JSON_OPTIONS
    )


def _build_outline_state(depth: Column, text: Column) -> Column:
    return F.struct(depth.alias("depth"), text.alias("text"))
