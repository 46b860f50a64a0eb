"""Aggregation and reshaping of sales: monthly aggregate, wide and long forms,
SKU-month rollup, star schema and control totals.

Long form is the canonical layout; the wide form is touched only at the edges
(unpivot on read, pivot on export).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reckon.functions.text import is_blank
from reckon.operators.frames import gather_equal, sum0
from reckon.operators.mapping import with_mapping
from reckon.operators.names import resolve_names

KEY = ["store_code", "channel", "category", "product_code", "product_name"]
MEASURES = ["qty", "gross", "net"]
DETAIL_COLUMNS = ["period", "date_raw", "store_name", "store_code", "city", "company", "channel",
                  "product_code", "category", "product_name", "system_name", "spec", "source_file",
                  "qty", "gross", "net", "discount"]
# Channel labels of the delivered tables ("堂食" dine-in, "外卖" delivery).
DINE_IN = "堂食"
DELIVERY = "外卖"
# Beverage scope of the SKU-month delivery (coffee drinks, non-coffee drinks).
BEVERAGE_CATEGORIES = ["01咖啡饮品", "02非咖啡饮品"]
# Merchandise scope: food boxes, cups, clothing, bags, coffee gear, home, other, single stores.
MERCHANDISE_CATEGORIES = ["11餐盒", "12周边-杯具", "13周边-服饰", "14周边-包袋挂件", "16周边-咖啡器具", "17周边-家居",
                          "18周边-其他", "19周边-门店限定"]
# Largest data-row count of one worksheet part of an export.
PART_ROW_CAP = 1_048_571
# Rows of one worksheet.
SHEET_ROW_CAP = 1_048_576


def month_list(first: str = "2022-01", last: str = "2025-06") -> list[str]:
    """Months from first to last inclusive, as YYYY-MM."""
    y, m = int(first[:4]), int(first[5:7])
    ly, lm = int(last[:4]), int(last[5:7])
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


# ---------------------------------------------------------------- aggregate

def dedup_exact(detail: DataFrame, ignore: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """Distinct detail rows over all columns but ``ignore``; NULL equals NULL."""
    kept = detail.drop(*ignore)
    return gather_equal(kept, kept.columns).distinct()


def dedup_removed(detail: DataFrame, ignore: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """What dedup_exact takes away: rows and qty, gross, net of the excess copies."""
    cols = [c for c in detail.columns if c not in ignore]
    groups = gather_equal(detail, cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
    extra = F.col("c") - 1
    return groups.agg(
        F.coalesce(F.sum(extra), F.lit(0)).alias("rows_removed"),
        *[sum0(extra * F.col(m)).alias(f"{m}_removed")
          for m in MEASURES])


def aggregate_periods(detail: DataFrame, mapping: DataFrame | None = None,
                      dedup: bool = False) -> DataFrame:
    """One row per KEY × period with summed measures and ``detail_rows``.

    Channels are mapped (unmapped rows keep their value) and every row of a
    code takes the code's resolved name.  Because the resolved name is a
    function of the code, rows are aggregated by the other keys first and the
    per-code names are joined to the much smaller aggregate afterwards; a
    catch-all code therefore never drags its raw rows through a join.
    """
    src = dedup_exact(detail).withColumn("source_file", F.lit(None).cast("string")) if dedup else detail
    names = resolve_names(src).select("product_code", F.col("name").alias("_resolved"))
    mapped = with_mapping(src, "channel", mapping) if mapping is not None else src
    pre = mapped.groupBy("store_code", "channel", "category", "product_code", "period").agg(
        *[sum0(m).alias(m) for m in MEASURES], F.count(F.lit(1)).alias("detail_rows"))
    # The name table is derived from the detail, so its size is only known at
    # run time: adaptive execution broadcasts it when it turns out small.
    named = pre.join(names, "product_code", "left")
    return named.select("store_code", "channel", "category", "product_code",
                        F.col("_resolved").alias("product_name"), "period",
                        *MEASURES, "detail_rows")


def control_totals(detail: DataFrame) -> DataFrame:
    """Rows and NULL-as-zero sums per month, with 'unparsed', 'blank' and 'total' buckets."""
    bucket = (F.when(F.col("period").isNotNull(), F.col("period"))
              .when(~is_blank("date_raw"), F.lit("unparsed")).otherwise(F.lit("blank")))
    measures = ["qty", "gross", "net", "discount"]
    # One pass: the rollup adds the grand total as the group with no bucket.
    per = detail.select(bucket.alias("bucket"), *measures).rollup("bucket").agg(
        F.count(F.lit(1)).alias("rows"), *[sum0(m).alias(m) for m in measures], F.grouping("bucket").alias("_g"))
    return per.select(F.when(F.col("_g") == 1, F.lit("total")).otherwise(F.col("bucket")).alias("bucket"),
                      "rows", *measures)


def date_dimension(detail: DataFrame) -> DataFrame:
    """Observed months with first-day date, year, month and quarter label 第N季."""
    months = detail.where(F.col("period").isNotNull()).select("period").distinct()
    d = F.to_date(F.concat(F.col("period"), F.lit("-01")))
    return months.select(
        "period", d.alias("date"), F.year(d).alias("year"), F.month(d).alias("month"),
        F.concat(F.lit("第"), F.quarter(d).cast("string"), F.lit("季")).alias("quarter"))


# ------------------------------------------------------------- wide / long

def wide_column(measure: str, period: str) -> str:
    """Name of a wide-table column, e.g. ``qty_sum_2023_01``."""
    return f"{measure}_sum_{period.replace('-', '_')}"


def wide_periods(wide: DataFrame) -> list[str]:
    """Months present as measure columns of a wide table (schema only, no scan)."""
    seen = []
    for c in wide.columns:
        if c.startswith("qty_sum_"):
            seen.append(c[len("qty_sum_"):].replace("_", "-"))
    return seen


def unpivot_periods(wide: DataFrame, periods: list[str] | None = None,
                    keys: list[str] = KEY) -> DataFrame:
    """Long form: one row per wide row and month with some measure present.

    One ``inline`` generator over an array of per-month structs reads the wide
    table once; a month is dropped only when all three measures are NULL.
    """
    periods = periods or wide_periods(wide)
    arr = F.array(*[
        F.struct(F.lit(p).alias("period"),
                 *[F.col(wide_column(m, p)).cast("double").alias(m) for m in MEASURES])
        for p in periods])
    some = F.col("qty").isNotNull() | F.col("gross").isNotNull() | F.col("net").isNotNull()
    return wide.select(*keys, F.inline(arr)).where(some)


def pivot_periods(long: DataFrame, periods: list[str], keys: list[str] = KEY, rows: int | None = None) -> DataFrame:
    """Wide form with columns ordered measure first, then month.

    Months are given explicitly, so the pivot needs no extra pass to find its
    values; an absent month stays NULL (never filled), a month that netted
    out stays 0.  A row with a NULL period or one outside ``periods`` has no
    column to go to and stops the job with an error that names the period.
    ``rows``, the most rows that ``long`` can have, keeps the memory of a task
    small for a large table.
    """
    named = F.coalesce("period", F.lit("NULL"))
    long = long.withColumn("period", F.when(F.coalesce(F.col("period").isin(periods), F.lit(False)), F.col("period"))
                           .otherwise(F.raise_error(F.concat(F.lit("no column for period "), named))))
    # Spark adds up each key and month first and then lays the months side by side.  With a key's rows in one
    # task, a row as wide as the result exists once per key and not once per key and month.
    laid = (gather_equal(long, keys, rows).groupBy(*keys).pivot("period", periods)
            .agg(*[sum0(m).alias(m) for m in MEASURES]))
    return laid.select(*keys, *[F.col(f"`{p}_{m}`").alias(wide_column(m, p)) for m in MEASURES for p in periods])


def split_rollup(long: DataFrame, scope: list[str] | None = BEVERAGE_CATEGORIES,
                 split: tuple[str, str] | None = (DINE_IN, DELIVERY),
                 split_names: tuple[str, str] = ("dine_in", "delivery")) -> DataFrame:
    """SKU-month rollup per (period, store_code, category, product_name).

    Codes sharing a name merge.  Totals sum all rows; each split column sums
    the rows of its exact channel and is 0 when there are none.
    """
    rows = long.where(F.col("category").isin(scope)) if scope else long
    aggs: list[Column] = [sum0(m).alias(m) for m in MEASURES]
    if split:
        for ch, nm in zip(split, split_names):
            aggs += [sum0(F.when(F.col("channel") == ch, F.col(m))).alias(f"{m}_{nm}") for m in MEASURES]
    return rows.groupBy("period", "store_code", "category", "product_name").agg(*aggs)


# -------------------------------------------------------------- star schema

def fact_sales(aggregate: DataFrame) -> DataFrame:
    """Fact rows: store, channel, product, month date and measures of the aggregate."""
    return aggregate.select(
        "store_code", "channel", "product_code",
        F.to_date(F.concat(F.col("period"), F.lit("-01"))).alias("date"),
        *MEASURES, "detail_rows")


def product_dimension(aggregate: DataFrame) -> DataFrame:
    """One row per product code with its name and category.

    ``ambiguous`` marks codes with more than one of either (NULL counts as
    empty text); while there are any, the dimension must not be delivered.
    """
    several = [F.min(F.coalesce(c, F.lit(""))) != F.max(F.coalesce(c, F.lit(""))) for c in ("product_name", "category")]
    return aggregate.groupBy("product_code").agg(
        F.max("product_name").alias("product_name"), F.max("category").alias("category"),
        (several[0] | several[1]).alias("ambiguous"))


def dimension_conflicts(aggregate: DataFrame) -> DataFrame:
    """Codes with more than one name or category, NULL counted as empty text."""
    return (aggregate.groupBy("product_code").agg(
        F.count_distinct(F.coalesce("product_name", F.lit(""))).alias("names"),
        F.count_distinct(F.coalesce("category", F.lit(""))).alias("categories"))
        .where((F.col("names") > 1) | (F.col("categories") > 1)))


# ------------------------------------------------------------ export parts

def plan_parts(detail: DataFrame, cap: int = PART_ROW_CAP) -> DataFrame:
    """Pack consecutive months into parts of at most ``cap`` rows, never splitting a month.

    Month counts are one small row per month; the greedy walk is an
    ``aggregate`` fold over the sorted month array, evaluated as one
    expression without collecting anything to the driver.
    """
    counts = (detail.where(F.col("period").isNotNull())
              .groupBy("period").agg(F.count(F.lit(1)).alias("rows")))
    months = counts.agg(F.array_sort(F.collect_list(F.struct("period", "rows"))).alias("m"))
    init = F.struct(F.lit(0).alias("part"), F.lit(0).cast("bigint").alias("used"),
                    F.array().cast("array<struct<period:string,rows:bigint,part:int>>").alias("out"))

    def step(acc, x):
        new_part = (acc["part"] == 0) | (acc["used"] + x["rows"] > F.lit(cap))
        part = F.when(new_part, acc["part"] + 1).otherwise(acc["part"])
        used = F.when(new_part, x["rows"]).otherwise(acc["used"] + x["rows"])
        item = F.struct(x["period"].alias("period"), x["rows"].alias("rows"), part.alias("part"))
        return F.struct(part.alias("part"), used.alias("used"),
                        F.concat(acc["out"], F.array(item)).alias("out"))

    walked = months.select(F.inline(F.aggregate("m", init, step)["out"]))
    w = Window.partitionBy("part")
    return walked.select(
        "period", "rows", F.col("part").cast("int"),
        F.when(F.min("period").over(w) == F.max("period").over(w), F.min("period").over(w))
        .otherwise(F.concat(F.min("period").over(w), F.lit("~"), F.max("period").over(w))).alias("label"),
        F.sum("rows").over(w).alias("part_rows"))
