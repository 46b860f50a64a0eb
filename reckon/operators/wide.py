"""Review and checks of the delivered wide table (keys + measure × month columns).

Row-wise totals across month columns are plain column arithmetic evaluated
inside the scan's codegen stage; nothing is unpivoted unless a job needs the
long form.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reckon.operators.aggregate import (BEVERAGE_CATEGORIES, DELIVERY, DINE_IN, KEY, MEASURES,
                                        SHEET_ROW_CAP, split_rollup, unpivot_periods, wide_column,
                                        wide_periods)
from reckon.operators.frames import attach_totals, count_values, distinct_counts, sum0

# Merchandise scope of the capacity check (lunch boxes, cups, clothing, bags,
# coffee gear, home goods, other merchandise, store exclusives).
MERCH_CATEGORIES = ["11餐盒", "12周边-杯具", "13周边-服饰", "14周边-包袋挂件", "16周边-咖啡器具",
                    "17周边-家居", "18周边-其他", "19周边-门店限定"]
EXPECTED_CHANNELS = [DINE_IN, DELIVERY]
TOLERANCE = 0.005


def row_total(wide: DataFrame, measure: str, null_if_empty: bool = False) -> Column:
    """Sum of a measure across all month columns of one row (NULL as 0).

    With ``null_if_empty`` the result is NULL when every month is NULL.
    """
    cols = [F.col(wide_column(measure, p)) for p in wide_periods(wide)]
    total = reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0.0)) for c in cols])
    if not null_if_empty:
        return total
    return F.when(F.coalesce(*cols).isNotNull(), total)


def category_inventory(wide: DataFrame) -> DataFrame:
    """Per category and overall: rows, distinct stores/codes/names, measure totals, blank-key rows.

    The overall row is made from the results per category.
    """
    blank_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in KEY])
    sums = (wide.select("category", *[row_total(wide, m).alias(m) for m in MEASURES], blank_key.alias("bk"))
            .groupBy("category").agg(F.count(F.lit(1)).alias("rows"), *[sum0(m).alias(m) for m in MEASURES],
                                     F.count_if("bk").alias("blank_key_rows")))
    names = {"store_code": "stores", "product_code": "codes", "product_name": "names"}
    values = count_values(wide.withColumnRenamed("category", "of"), "of", names)
    per = sums.join(values.groupBy("of").agg(*distinct_counts(names)), F.col("category").eqNullSafe(F.col("of")))
    every = sums.groupBy(F.lit("overall").alias("level")).agg(
        F.sum("rows").alias("rows"), *[sum0(m).alias(m) for m in MEASURES], F.sum("blank_key_rows").alias("blank_key_rows"))
    overall = attach_totals(every, values.select("column", "value").distinct().agg(*distinct_counts(names)))
    out = ["level", "category", "rows", *names.values(), *MEASURES, "blank_key_rows"]
    return (per.withColumn("level", F.lit("category")).select(*out)
            .unionByName(overall.withColumn("category", F.lit(None).cast("string")).select(*out)))


def long_summary(wide: DataFrame) -> DataFrame:
    """Per category of the long form: rows, stores, names, month span, active months, unnamed rows."""
    long = unpivot_periods(wide)
    per = long.groupBy("category", "period", "store_code", "product_name").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("category").agg(
        F.sum("n").alias("rows"), F.count_distinct("store_code").alias("stores"),
        F.count_distinct("product_name").alias("names"), F.min("period").alias("first_period"),
        F.max("period").alias("last_period"), F.count_distinct("period").alias("active_months"),
        F.coalesce(F.sum(F.when(F.col("product_name").isNull(), F.col("n"))), F.lit(0)).alias("blank_name_rows"))


def capacity_report(wide: DataFrame, cap: int = SHEET_ROW_CAP,
                    scopes: dict[str, list[str]] | None = None) -> DataFrame:
    """SKU-month rows per scope and year (and 'all') against the sheet row cap."""
    scopes = scopes or {"beverage": BEVERAGE_CATEGORIES, "merch": MERCH_CATEGORIES}
    scopes = dict(scopes)
    scopes["combined"] = sorted({c for v in scopes.values() for c in v})
    sku = unpivot_periods(wide).select("period", "store_code", "category", "product_name").distinct()
    tagged = sku.select(
        F.explode(F.array(*[F.when(F.col("category").isin(cats), F.lit(s)) for s, cats in scopes.items()]))
        .alias("scope"), "period").where(F.col("scope").isNotNull())
    per = tagged.select("scope", F.explode(F.array(F.substring("period", 1, 4), F.lit("all"))).alias("year"))
    counts = per.groupBy("scope", "year").agg(F.count(F.lit(1)).alias("rows"))
    every = wide.sparkSession.createDataFrame([(s, "all") for s in scopes], "scope string, year string")
    full = counts.join(every, ["scope", "year"], "full")
    rows = F.coalesce("rows", F.lit(0)).cast("bigint")
    return full.select("scope", "year", rows.alias("rows"), (F.lit(cap) - rows).alias("headroom"),
                       (rows <= cap).alias("fits"))


def top_names_per_category(wide: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` product names by quantity within each category."""
    per = wide.groupBy("category", "product_name").agg(F.sum(row_total(wide, "qty", True)).alias("qty"))
    w = Window.partitionBy("category").orderBy(F.desc_nulls_last("qty"), F.asc_nulls_last("product_name"))
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("category", "product_name", "qty", F.col("rank").cast("int")))


def collapse_impact(wide: DataFrame) -> DataFrame:
    """What dropping the product code from the key merges: coarse keys, merged pairs and rows."""
    pairs = wide.groupBy("category", "product_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("product_code").alias("codes"))
    merged = pairs.agg(F.count_if(F.col("codes") > 1).alias("merged_pairs"),
                       F.coalesce(F.sum(F.when(F.col("codes") > 1, F.col("rows"))), F.lit(0)).alias("merged_rows"))
    coarse = wide.agg(F.count(F.lit(1)).alias("wide_rows"),
                      F.count_distinct(F.struct("store_code", "channel", "category", "product_name"))
                      .alias("coarse_keys"))
    from reckon.operators.frames import attach_totals
    return attach_totals(coarse, merged).select("wide_rows", "coarse_keys", "merged_pairs", "merged_rows")


def check_channel_domain(df: DataFrame, expected: list[str] = EXPECTED_CHANNELS, col: str = "channel") -> DataFrame:
    """Values of ``col`` against the exact expected set: unexpected (NULL included) and missing."""
    per = df.groupBy(F.col(col).alias("channel")).agg(F.count(F.lit(1)).alias("rows"))
    exp = df.sparkSession.createDataFrame([(e,) for e in expected], "channel string")
    full = per.join(exp.withColumn("_exp", F.lit(True)), "channel", "full")
    status = (F.when(F.col("rows").isNull(), "missing")
              .when(F.col("_exp") & F.col("channel").isNotNull(), "expected").otherwise("unexpected"))
    return full.select("channel", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                       status.alias("status"), (status == "expected").alias("ok"))


def build_sku_monthly(wide: DataFrame) -> DataFrame:
    """Beverage SKU-month rows with totals and the dine-in/delivery split."""
    return split_rollup(unpivot_periods(wide))


def check_additivity(sku: DataFrame, tol: float = TOLERANCE,
                     parts: tuple[str, str] = ("dine_in", "delivery")) -> DataFrame:
    """SKU-month rows whose channel columns do not add up to the total, per measure."""
    keys = ["period", "store_code", "category", "product_name"]
    long = sku.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("total"),
                 (F.col(f"{m}_{parts[0]}") + F.col(f"{m}_{parts[1]}")).alias("parts")) for m in MEASURES]))
        .alias("x")).select(*keys, "x.*")
    return (long.where(F.abs(F.col("total") - F.col("parts")) > tol)
            .withColumn("diff", F.col("total") - F.col("parts")))


def reconcile_wide_long(wide: DataFrame, sku: DataFrame, scope: list[str] = BEVERAGE_CATEGORIES,
                        tol: float = TOLERANCE) -> DataFrame:
    """Per month and measure: wide column sums against SKU-month sums.

    The wide side is read straight from its month columns, without the rules
    for absent months that built the SKU-month rows, so a shifted, lost or
    doubled month shows up as a difference.
    """
    periods = wide_periods(wide)

    def months(df: DataFrame, value) -> DataFrame:
        return df.select(F.inline(F.array(*[F.struct(
            F.lit(p).alias("period"), *[value(wide_column(m, p)).cast("double").alias(m) for m in MEASURES]) for p in periods])))

    def by_measure(df: DataFrame, total: str) -> DataFrame:
        return df.groupBy("period").agg(*[sum0(m).alias(m) for m in MEASURES]).select("period", F.inline(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(m).alias(total)) for m in MEASURES])))
    # A zero for every month keeps those without rows in scope.
    zeros = months(wide.sparkSession.range(1), lambda _: F.lit(0.0))
    wide_long = by_measure(months(wide.where(F.col("category").isin(scope)), F.col).unionByName(zeros), "wide_total")
    long_long = by_measure(sku, "long_total")
    j = wide_long.join(long_long, ["period", "measure"], "left")
    lt = F.coalesce("long_total", F.lit(0.0))
    diff = F.col("wide_total") - lt
    return j.select("period", "measure", "wide_total", lt.alias("long_total"), diff.alias("diff"),
                    (F.abs(diff) <= tol).alias("ok"))


class EmptyScope(ValueError):
    """A scope filter left no rows."""


def filter_scope(df: DataFrame, values: list[str], col: str = "category") -> DataFrame:
    """Rows whose ``col`` is one of ``values``, wholly empty rows dropped; refuses an empty result."""
    kept = df.where(F.col(col).isin(values)).dropna(how="all")
    if kept.limit(1).count() == 0:
        raise EmptyScope(f"no rows with {col} in {values}")
    return kept
