"""Product-name rules: junk placeholders and latest-value selection."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from reckon.functions.text import col_of, strip

# Exact placeholder tokens that stand for "no name" in the extracts.
JUNK_TOKENS = ["-", "--", "null", "NULL", "N/A", "#N/A"]
# Marker for test items ("测试" means "test").
TEST_MARK_ZH = "测试"
TEST_MARK_EN = "test"
# The whole rule as one regular expression over the stripped text: at most one
# character, digits with an optional fraction, or a token (whole text); or a
# test marker anywhere, the English one in any case.
JUNK_RE = (r"(?s)\A(?:.?|[0-9]+(?:\.[0-9]+)?|" + "|".join(re.escape(t) for t in JUNK_TOKENS) + r")\z"
           + "|" + TEST_MARK_ZH + "|(?i:" + TEST_MARK_EN + ")")


def is_junk(c: str | Column) -> Column:
    """Placeholder names, judged on whitespace-stripped text.

    Blank, at most one character, digits with an optional fraction, a null
    token, or a test item (``测试`` or ``test`` in any case).  Only NULL input
    gives NULL; callers decide how to treat it.
    """
    return strip(col_of(c)).rlike(JUNK_RE)


def is_good_name(c: str | Column) -> Column:
    """Non-NULL and not junk."""
    cc = col_of(c)
    return cc.isNotNull() & ~F.coalesce(is_junk(cc), F.lit(True))


def latest(value: Column, period: Column, where: Column | None = None) -> Column:
    """Aggregate: the value of the latest period, ties to the larger value.

    Rows where value or period is NULL (or ``where`` is false) are ignored.
    ``max`` over a struct keeps this a single hash aggregate with partial
    aggregation, so a hot key never gathers its rows in one place.
    """
    cond = value.isNotNull() & period.isNotNull()
    if where is not None:
        cond = cond & where
    return F.max(F.when(cond, F.struct(period.alias("p"), value.alias("v"))))
