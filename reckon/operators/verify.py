"""Independent verification of a delivered SKU-month output against the wide table.

Nothing here uses the code that builds the delivery: the source side is summed
straight from the wide table's month columns, the delivered side is read as it
was stored.  A delivery has the columns ``delivery_file``, ``sheet_no`` and
``row_no`` (its stored order), the keys, and three amounts in total and per
channel.  Texts are compared trimmed, NULL counts as empty text or 0, and
amounts are compared as decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reckon.functions.text import strip
from reckon.operators.aggregate import BEVERAGE_CATEGORIES, DELIVERY, DINE_IN, MEASURES, month_list, wide_column, wide_periods
from reckon.operators.frames import MONEY, attach_totals

KEYS = ["period", "store_code", "category", "product_name"]
CHANNELS = {"dine_in": DINE_IN, "delivery": DELIVERY}


def _text(c: str) -> Column:
    return F.coalesce(strip(c), F.lit(""))


def _money(c: str) -> Column:
    return F.coalesce(F.col(c).cast(MONEY), F.lit(0).cast(MONEY))


def _differs(a: Column, b: Column) -> Column:
    return F.abs(a - b) > F.expr("0.005BD")


def _amount(measure: str, channel: str) -> str:
    return measure if channel == "all" else f"{measure}_{channel}"


def as_compared(delivered: DataFrame) -> DataFrame:
    """The delivery with trimmed keys and decimal amounts, NULL as empty text and 0."""
    amounts = [_amount(m, c) for c in ("all", *CHANNELS) for m in MEASURES]
    return delivered.select("delivery_file", "sheet_no", "row_no", *[_text(k).alias(k) for k in KEYS],
                            *[_money(a).alias(a) for a in amounts])


def monthly_totals(delivered: DataFrame) -> DataFrame:
    """Control totals of a delivery: rows and the sum of every amount per month."""
    rows = as_compared(delivered)
    amounts = rows.columns[3 + len(KEYS):]
    return rows.groupBy("period").agg(F.count(F.lit(1)).alias("rows"), *[F.sum(a).alias(a) for a in amounts])


def _in_scope(wide: DataFrame, scope: list[str]) -> DataFrame:
    return wide.where(_text("category").isin(scope)).withColumn("channel", _text("channel"))


def compare_totals(delivered: DataFrame, wide: DataFrame, scope: list[str] = BEVERAGE_CATEGORIES) -> DataFrame:
    """Source and delivered sum per month, measure and channel ('all', 'dine_in', 'delivery'), and whether they differ.

    Covers the months of the wide table; one that only one side has counts as 0 on the other.
    """
    months = wide_periods(wide)
    columns = {(p, m): wide_column(m, p) for p in months for m in MEASURES}
    # One row per channel value, so every later step reads a handful of rows.
    sums = _in_scope(wide, scope).groupBy("channel").agg(*[F.sum(_money(c)).alias(c) for c in columns.values()])
    long = sums.select("channel", F.inline(F.array(*[
        F.struct(F.lit(p).alias("period"), F.lit(m).alias("measure"), F.col(c).alias("v"))
        for (p, m), c in columns.items()])))
    split = F.array(F.lit("all"), *[F.when(F.col("channel") == label, F.lit(c)) for c, label in CHANNELS.items()])
    source = (long.select("period", "measure", "v", F.explode(split).alias("channel")).where("channel is not null")
              .groupBy("period", "measure", "channel").agg(F.sum("v").alias("source")))
    out = monthly_totals(delivered).select("period", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.lit(c).alias("channel"), F.col(_amount(m, c)).alias("delivered"))
        for c in ("all", *CHANNELS) for m in MEASURES])))
    both = source.join(out.where(F.col("period").isin(months)), ["period", "measure", "channel"], "full").select(
        "period", "measure", "channel", *[F.coalesce(s, F.lit(0)).alias(s) for s in ("source", "delivered")])
    return both.withColumn("differs", _differs(F.col("source"), F.col("delivered")))


def order_problems(delivered: DataFrame) -> DataFrame:
    """Rows whose key equals ('duplicate') or precedes ('inversion') that of the row stored before them.

    The order is the stored one: sheets of a file, rows of a sheet.  Rows are
    compared within each sheet, which a worksheet's row limit bounds; sheets
    meet in a table of their first and last keys.
    """
    rows = delivered.select("delivery_file", "sheet_no", "row_no", F.struct(*[_text(k).alias(k) for k in KEYS]).alias("key"))
    in_sheet = Window.partitionBy("delivery_file", "sheet_no").orderBy("row_no")
    inner = rows.withColumn("before", F.lag("key").over(in_sheet))
    ends = rows.groupBy("delivery_file", "sheet_no").agg(
        F.min("row_no").alias("row_no"), F.min_by("key", "row_no").alias("key"), F.max_by("key", "row_no").alias("last"))
    in_file = Window.partitionBy("delivery_file").orderBy("sheet_no")
    across = ends.withColumn("before", F.lag("last").over(in_file)).drop("last")
    problem = (F.when(F.col("key") == F.col("before"), "duplicate")
               .when(F.col("key") < F.col("before"), "inversion"))
    return inner.unionByName(across).withColumn("problem", problem).where("problem is not null")


def verify_delivery(delivered: DataFrame, wide: DataFrame, scope: list[str] = BEVERAGE_CATEGORIES,
                    months: list[str] | None = None) -> DataFrame:
    """One row per check with its number of failures, then the verdict.

    Only blocking checks decide the verdict; the others point out values that
    are unlikely but possible.  The row for blank names carries their amounts.
    """
    rows, zero = as_compared(delivered), F.lit(0).cast(MONEY)
    qty, gross, net, unnamed = F.col("qty"), F.col("gross"), F.col("net"), F.col("product_name") == ""
    split_off = [_differs(F.col(m), F.col(f"{m}_dine_in") + F.col(f"{m}_delivery")) for m in MEASURES]
    row_checks = {
        "channel_split": split_off[0] | split_off[1] | split_off[2],
        "stray_category": ~F.col("category").isin(scope),
        "blank_name": unnamed,
        "negative_qty": qty < 0,
        "negative_gross": gross < 0,
        "negative_net": net < 0,
        "net_over_gross": (net > gross) & _differs(net, gross),
        "zero_qty_amount": (qty == 0) & (_differs(gross, zero) | _differs(net, zero)),
    }
    absent = [(F.count_if(F.col("category") == c) == 0).cast("long") for c in scope]
    of_rows = rows.agg(*[F.count_if(c).alias(n) for n, c in row_checks.items()],
                       sum(absent[1:], absent[0]).alias("missing_category"),
                       *[F.coalesce(F.sum(F.when(unnamed, F.col(m))), zero).cast("double").alias(f"unnamed_{m}")
                         for m in MEASURES])
    of_months = rows.select("period").distinct().agg(
        F.count_if(~F.col("period").isin(months or month_list())).alias("extra_month"))
    every = F.col("channel") == "all"
    of_totals = compare_totals(delivered, wide, scope).agg(
        F.count_if(F.col("differs") & every).alias("month_totals"),
        F.count_if(F.col("differs") & ~every).alias("channel_totals"))
    of_source = _in_scope(wide, scope).agg(
        F.count_if(~F.col("channel").isin(list(CHANNELS.values()))).alias("other_channel"))
    of_order = order_problems(delivered).agg(
        F.count_if(F.col("problem") == "duplicate").alias("duplicate_key"),
        F.count_if(F.col("problem") == "inversion").alias("disorder"))
    one = of_rows
    for part in (of_months, of_totals, of_source, of_order):
        one = attach_totals(one, part)

    blocking = ["month_totals", "channel_totals", "extra_month", "other_channel", "channel_split", "stray_category",
                "duplicate_key", "disorder"]
    hints = ["missing_category", "blank_name", "negative_qty", "negative_gross", "negative_net", "net_over_gross",
             "zero_qty_amount"]
    failed = [(F.col(c) > 0).cast("long") for c in blocking]
    one = one.withColumn("verdict", sum(failed[1:], failed[0]))
    result = one.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("check"), F.lit(c not in hints).alias("blocking"), F.col(c).alias("failures"),
                 (F.col(c) == 0).alias("ok"),
                 *[(F.col(f"unnamed_{m}") if c == "blank_name" else F.lit(None).cast("double")).alias(m) for m in MEASURES])
        for c in [*blocking, *hints, "verdict"]])))
    return result
