"""Text helpers shared by the screening and ledger operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when text is stripped: the Unicode
# white space set of Python's str.strip (including the information
# separators U+001C to U+001F).
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space (a character-set trim, no
    regular expression)."""
    return F.btrim(c.cast("string"), F.lit(WHITESPACE))


def whitespace_chars_sql() -> str:
    """The white space set as a DuckDB string expression."""
    return " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE)
