"""Reconciliation checks: every produced table is compared with its input.

Checks return rows with an ``ok`` column; ``require`` turns a failed check
into an exception so a pipeline stops before writing a wrong result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reckon.operators.aggregate import MEASURES
from reckon.operators.frames import attach_totals, sum0

TOLERANCE = 0.005


class CheckFailed(RuntimeError):
    """A reconciliation found a difference beyond its tolerance."""


def require(check: DataFrame, what: str) -> None:
    """Raise ``CheckFailed`` listing the rows of ``check`` whose ``ok`` is false."""
    bad = check.where(~F.coalesce(F.col("ok"), F.lit(False)))
    if examples := bad.take(5):
        raise CheckFailed(f"{what}: {bad.count()} failing row(s), for example {examples}")


def reconcile_totals(detail: DataFrame, aggregate: DataFrame, tol: float = TOLERANCE) -> DataFrame:
    """Rows and measure totals of an aggregate against its input, within ``tol``."""
    a = detail.agg(F.count(F.lit(1)).cast("double").alias("a_rows"),
                   *[sum0(m).alias(f"a_{m}") for m in MEASURES])
    b = aggregate.agg(F.coalesce(F.sum("detail_rows"), F.lit(0)).cast("double").alias("b_rows"),
                      *[sum0(m).alias(f"b_{m}") for m in MEASURES])
    both = attach_totals(a, b)
    names = ["rows"] + MEASURES
    long = both.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("measure"), F.col(f"a_{n}").alias("a_total"), F.col(f"b_{n}").alias("b_total"))
        for n in names])).alias("x")).select("x.*")
    diff = F.col("a_total") - F.col("b_total")
    return long.select("measure", "a_total", "b_total", diff.alias("diff"), (F.abs(diff) <= tol).alias("ok"))
