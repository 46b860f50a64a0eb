"""Text cleaning rules shared by every job.

Delivered extracts pad values with ASCII spaces, tabs, line breaks, no-break
spaces and the ideographic space U+3000.  Spark's ``trim`` only removes
ASCII spaces, so stripping is done with one explicit whitespace class that
behaves the same in Java and RE2 regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace: ASCII controls \t \n \v \f \r, the separators
# \x1c-\x1f, space, NEL, no-break space, Ogham space, the U+2000-U+200A
# spaces, line and paragraph separators, narrow no-break space, medium
# mathematical space and the ideographic space.
WS = (
    r"[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# The same characters as one string, for Spark's character-set trim.
WS_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
            + "\u2028\u2029\u202f\u205f\u3000")
_ALL_WS = rf"{WS}+"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove Unicode whitespace at both ends; NULL stays NULL.

    A character-set trim, not a regular expression: it runs in generated
    code at memory speed.
    """
    return F.trim(col_of(c), F.lit(WS_CHARS))


def clean(c: str | Column) -> Column:
    """Strip Unicode whitespace and turn empty text into NULL."""
    return F.nullif(strip(c), F.lit(""))


def is_blank(c: str | Column) -> Column:
    """True for NULL or text that is empty after stripping whitespace."""
    return F.coalesce(strip(c) == "", F.lit(True))


def remove_all_ws(c: str | Column) -> Column:
    """Delete every whitespace character, inner ones included."""
    return F.regexp_replace(col_of(c), _ALL_WS, "")


def blank_as(c: str | Column, label: str) -> Column:
    """The cleaned value, with NULL or empty text shown as ``label``."""
    return F.coalesce(clean(c), F.lit(label))


def joined_sorted(values: Column, sep: str = "|") -> Column:
    """Join an array of strings in ascending order."""
    return F.array_join(F.array_sort(values), sep)
