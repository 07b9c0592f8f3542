"""Whitespace stripping and case conversion for string columns."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, plus the separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace; Spark's ``trim`` only removes spaces by default."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_line(line: Column) -> Column:
    """Strip a line, with a fast path for the common case of a line enclosed in braces."""
    return F.when(line.startswith("{") & line.endswith("}"), line).otherwise(
        strip(line)
    )


def ascii_upper(text: Column) -> Column:
    """Uppercase only ASCII letters, so non-ASCII characters never map to ASCII ones."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)
