"""Locate and classify JSON syntax errors so that producers can fix malformed lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysieve.functions.json_outline import UNCLOSED_STRING_PATTERN
from skysieve.operators.parsing import drop_blank_lines, parse_lines
from skysieve.primitives.shaping import prevent_filter_pushdown, alias_columns
from skysieve.schema import FEED_ORDER

_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"

# Matches a token and its trailing whitespace. Matching stops where no valid token starts.
_TOKEN_PATTERN = rf'\G(?:{UNCLOSED_STRING_PATTERN}"|{_NUMBER_PATTERN}|true|false|null|[\[\]{{}}:,])[ \t\r\n]*+'

_VALUE_START_CHARS = '"[{-0123456789tfn'


def syntax_errors(lines: DataFrame) -> DataFrame:
    """Return the first syntax error of each malformed line, in one pass and without a shuffle.

    ``error_position`` is the 1-based code point position in the stripped line. ``problem`` is

    - 'extra_data' for anything after a complete value;
    - 'ends_early' just past the end of a line truncated between tokens;
    - 'unclosed_string' at the opening quote of an unterminated string;
    - 'unexpected' where no expected token starts, and within a string at a control character,
      the backslash of an invalid escape, or an invalid UTF-8 byte.
    """
    raw = F.col("raw")
    allowed_chars = F.col("progress.allowed")
    offset = F.col("progress.read")
    bad_bytes_as_control = F.translate(F.make_valid_utf8(raw), "�", "\x01")
    malformed_df = (
        prevent_filter_pushdown(
            parse_lines(drop_blank_lines(lines)).select(*FEED_ORDER, "raw", "syntax")
        )
        .filter(F.col("syntax") == "malformed_json")
        .withColumn(
            "raw", F.when(F.is_valid_utf8(raw), raw).otherwise(bad_bytes_as_control)
        )
    )
    tokens = F.regexp_extract_all(raw, F.lit(_TOKEN_PATTERN), 0)
    initial_state = _parser_state(0, _VALUE_START_CHARS, F.lit(b""))
    scanned_df = prevent_filter_pushdown(
        malformed_df.withColumn("progress", F.aggregate(tokens, initial_state, _step))
    )

    remainder = F.substr(raw, offset + 1)
    in_string = remainder.startswith('"') & allowed_chars.contains('"')
    is_unclosed = in_string & remainder.rlike(rf"\A{UNCLOSED_STRING_PATTERN}\\?\z")
    valid_prefix_length = F.length(
        F.regexp_extract(remainder, rf"\A{UNCLOSED_STRING_PATTERN}", 0)
    )
    position = (
        offset + 1 + F.when(in_string & ~is_unclosed, valid_prefix_length).otherwise(0)
    )
    problem = (
        F.when(allowed_chars == "", "extra_data")
        .when(remainder == "", "ends_early")
        .when(is_unclosed, "unclosed_string")
        .otherwise("unexpected")
    )
    error_columns = {"error_position": position.cast("long"), "problem": problem}
    return scanned_df.select(*FEED_ORDER, *alias_columns(error_columns))


def _parser_state(
    offset: Column | int, allowed_chars: Column | str, bracket_stack: Column
) -> Column:
    """Build the parser state: offset, allowed next characters and stack of closing brackets."""
    return F.struct(
        *alias_columns(
            {
                "read": offset,
                "allowed": allowed_chars,
                "closers": bracket_stack,
                "stuck": False,
            }
        )
    )


def _step(so_far: Column, token: Column) -> Column:
    """Advance the parser state by one token, halting at the first unexpected token."""
    first_char = F.substring(token, 1, 1)
    previous_stack = so_far["closers"]
    bracket_stack = (
        F.when(first_char == "{", F.concat(F.lit(b"}"), previous_stack))
        .when(first_char == "[", F.concat(F.lit(b"]"), previous_stack))
        .when(first_char.isin("}", "]"), F.substr(previous_stack, F.lit(2)))
        .otherwise(previous_stack)
    )
    stack_top = F.substring(bracket_stack, 1, 1).cast("string")
    is_key = (first_char == '"') & ~so_far["allowed"].startswith(_VALUE_START_CHARS)
    allowed_chars = (
        F.when(first_char == "{", '"}')
        .when(first_char == "[", _VALUE_START_CHARS + "]")
        .when((first_char == ",") & (stack_top == "}"), '"')
        .when(first_char.isin(",", ":"), _VALUE_START_CHARS)
        .when(is_key, ":")
        .when(stack_top == "", "")
        .otherwise(F.concat(F.lit(","), stack_top))
    )
    is_accepted = ~so_far["stuck"] & so_far["allowed"].contains(first_char)
    next_state = _parser_state(
        so_far["read"] + F.length(token), allowed_chars, bracket_stack
    )
    return F.when(is_accepted, next_state).otherwise(
        so_far.withField("stuck", F.lit(True))
    )
