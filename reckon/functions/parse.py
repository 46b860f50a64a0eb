"""Cell parsers re-expressed as column expressions.

Each rule runs inside whole-stage codegen: regular expressions, ``try_cast``
and date arithmetic only, no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reckon.functions.text import clean, col_of, strip

# Finite ASCII decimal text with optional sign, fraction and exponent.
NUMBER_RE = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Digits with an optional .fraction, the form spreadsheets give integer ids.
DIGITS_FRACTION_RE = r"\A[0-9]+(\.[0-9]+)?\z"
DIGITS_RE = r"\A[0-9]+\z"
# Currency symbols and thousands separators removed before parsing amounts.
AMOUNT_NOISE = ",¥￥"
SERIAL_EPOCH = "1899-12-30"


def finite_number(text: Column) -> Column:
    """Parse text that is already cleaned of noise; NULL unless finite.

    The pattern admits no 'nan' or 'inf' spellings, so only an overflowing
    exponent can give an infinite value, and that is dropped.
    """
    v = F.when(text.rlike(NUMBER_RE), text.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def amount(c: str | Column) -> Column:
    """Amount cell to double: drop , ¥ ￥, strip, accept finite decimals."""
    t = strip(F.translate(col_of(c), AMOUNT_NOISE, ""))
    return finite_number(t)


def amount_status(c: str | Column) -> Column:
    """'blank', 'number' or 'invalid' for an amount cell."""
    cc = col_of(c)
    return (
        F.when(clean(cc).isNull(), F.lit("blank"))
        .when(amount(cc).isNotNull(), F.lit("number"))
        .otherwise(F.lit("invalid"))
    )


def number_in_text(c: str | Column) -> Column:
    """Numeric value of a text cell after removing commas, else NULL."""
    return finite_number(strip(F.translate(col_of(c), ",", "")))


def month_of(c: str | Column) -> Column:
    """Sale-date text to ``YYYY-MM``.

    ``/`` and ``年`` become ``-`` and ``月`` is deleted; a leading four-digit
    year, ``-`` and a one- or two-digit month 1-12 not followed by another
    digit give the month.  Anything else is NULL.
    """
    t = F.regexp_replace(F.translate(strip(c), "/年", "--"), "月", "")
    pat = r"\A([0-9]{4})-([0-9]{1,2})(?:[^0-9]|\z)"
    year = F.regexp_extract(t, pat, 1)
    month = F.regexp_extract(t, pat, 2)
    ok = t.rlike(pat) & month.try_cast("int").between(1, 12)
    return F.when(ok, F.concat(year, F.lit("-"), F.lpad(month, 2, "0")))


def month_status(c: str | Column) -> Column:
    return (
        F.when(clean(c).isNull(), F.lit("blank"))
        .when(month_of(c).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("unparsed"))
    )


def is_serial(c: str | Column) -> Column:
    """True when the stripped text is a number strictly inside (20000, 60000)."""
    s = strip(c)
    return F.coalesce(F.abs(F.when(s.rlike(NUMBER_RE), s.try_cast("double")) - 40000) < 20000, F.lit(False))


def day_of(c: str | Column, blank_as: str | None = None) -> Column:
    """Flight-date text to a day.

    A number strictly between 20000 and 60000 is a spreadsheet serial counted
    from 1899-12-30 with the fraction dropped; other text keeps its first ten
    characters.  Blank gives NULL, or ``blank_as`` when given.

    The stripped text is referenced as few times as possible (the range test
    is one comparison), since every reference is evaluated again per row.
    """
    s = strip(c)
    v = F.when(s.rlike(NUMBER_RE), s.try_cast("double"))
    serial = F.date_format(
        F.date_add(F.lit(SERIAL_EPOCH).cast("date"), F.floor(v).cast("int")),
        "yyyy-MM-dd",
    )
    day = F.when(F.abs(v - 40000) < 20000, serial).otherwise(F.substring(s, 1, 10))
    if blank_as is None:
        return F.when(s != "", day)
    return F.when(s != "", day).otherwise(F.lit(blank_as))


def ticket_key(c: str | Column) -> Column:
    """Match key of a ticket id.

    Digits with an optional .fraction become the integer part without leading
    zeros ('0' when all zeros); other text is kept as stripped; blank is NULL.
    Working on text keeps every digit, even beyond 2^53.
    """
    s = strip(c)
    no_zeros = F.ltrim(F.substring_index(s, ".", 1), F.lit("0"))
    digits = F.coalesce(F.nullif(no_zeros, F.lit("")), F.lit("0"))
    return F.when(s == "", F.lit(None).cast("string")).when(s.rlike(DIGITS_FRACTION_RE), digits).otherwise(s)


def ticket_kind(c: str | Column) -> Column:
    t = clean(c)
    return (
        F.when(t.isNull(), F.lit("blank"))
        .when(t.rlike(DIGITS_RE), F.lit("digits"))
        .when(t.rlike(DIGITS_FRACTION_RE), F.lit("decimal"))
        .otherwise(F.lit("text"))
    )


def pad13(key: str | Column) -> Column:
    """Left-pad a 1-12 digit key to 13 with zeros; never cut longer text."""
    k = col_of(key)
    return F.when(k.rlike(r"\A[0-9]{1,12}\z"), F.lpad(k, 13, "0")).otherwise(k)
