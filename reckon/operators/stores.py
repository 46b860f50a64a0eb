"""Comparisons of sales workbooks and of stores over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reckon.operators.frames import gather_equal, sum0
from reckon.operators.pairs import pairs_within


def find_resent_workbooks(detail: DataFrame) -> DataFrame:
    """Pairs of workbooks that hold the same rows, and the net that loading both counts twice.

    Equal rows are brought together once and counted per workbook.  Rows that
    the same workbooks hold equally often are then added up, so that a month
    sent twice pairs its two workbooks once and not for each of its rows.
    """
    values = [c for c in detail.columns if c != "source_file"]
    filled = detail.where(F.coalesce(*[F.col(c).cast("string") for c in values]).isNotNull())
    counted = gather_equal(filled, values).groupBy(*values, "source_file").agg(F.count("*").alias("n"))
    sizes = filled.groupBy("source_file").agg(F.count("*").alias("rows"))
    holders = (counted.groupBy(*values).agg(F.array_sort(F.collect_list(F.struct("source_file", "n"))).alias("files"))
               .where(F.size("files") > 1).groupBy("files").agg(F.count("*").alias("rows"), sum0("net").alias("net")))
    both = F.least("a.n", "b.n")
    shared = (pairs_within(holders, "files")
              .groupBy(F.col("a.source_file").alias("file_a"), F.col("b.source_file").alias("file_b"))
              .agg(F.sum(F.col("rows") * both).alias("shared"), F.sum(F.col("net") * both).alias("net")))
    a = sizes.select(F.col("source_file").alias("file_a"), F.col("rows").alias("rows_a"))
    b = sizes.select(F.col("source_file").alias("file_b"), F.col("rows").alias("rows_b"))
    return shared.join(a, "file_a").join(b, "file_b").select(
        "file_a", "file_b", "rows_a", "rows_b", "shared", (F.col("shared") / F.least("rows_a", "rows_b")).alias("share"), "net")


def store_history(detail: DataFrame) -> DataFrame:
    """Periods in which a store kept its name, city and company, so that past sales stay with the owner of their time.

    Each month has the largest of its texts, or else that of the store's month
    before.  Months without rows neither begin nor end a version.
    """
    attributes = ["store_name", "city", "company"]
    used = detail.where(F.col("store_code").isNotNull() & F.col("period").isNotNull())
    months = (used.groupBy("store_code", "period", *attributes).agg(sum0("net").alias("net"))
              .groupBy("store_code", "period").agg(*[F.max(a).alias(a) for a in attributes], sum0("net").alias("net")))
    in_time = Window.partitionBy("store_code").orderBy("period")
    known = months.withColumns({a: F.last(a, ignorenulls=True).over(in_time) for a in attributes})
    same = F.lag(F.struct(*attributes)).over(in_time).eqNullSafe(F.struct(*attributes))
    numbered = known.withColumn("new", (~same).cast("int")).withColumn("version", F.sum("new").over(in_time).cast("int"))
    versions = numbered.groupBy("store_code", "version", *attributes).agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period"), F.count("*").alias("months"),
        sum0("net").alias("net"))
    last = F.max("version").over(Window.partitionBy("store_code"))
    return versions.select("store_code", "version", *attributes, "first_period", "last_period",
                           (F.col("version") == last).alias("is_current"), "months", "net")


def same_store_growth(detail: DataFrame) -> DataFrame:
    """Net sales against the same month a year earlier, per city, over stores that sold in both."""
    per_month = (detail.where(F.col("store_code").isNotNull() & F.col("period").isNotNull())
                 .groupBy("store_code", "period", "city").agg(sum0("net").alias("net")))
    cities = (per_month.where(F.col("city").isNotNull()).groupBy("store_code")
              .agg(F.max(F.struct("period", "city"))["city"].alias("city")))
    sales = per_month.groupBy("store_code", "period").agg(F.sum("net").alias("net"))
    year = F.substring("period", 1, 4).cast("int")
    later = sales.select("store_code", F.concat((year + 1).cast("string"), F.substring("period", 5, 3)).alias("period"),
                         F.col("net").alias("prior_net"))
    both = sales.join(later, ["store_code", "period"]).join(cities, "store_code", "left")
    sums = both.groupBy("city", "period").agg(F.count("*").alias("stores"), F.sum("net").alias("net"),
                                              F.sum("prior_net").alias("prior_net"))
    growth = F.when(F.abs("prior_net") >= 0.005, F.col("net") / F.when(F.abs("prior_net") >= 0.005, F.col("prior_net")) - 1)
    return sums.select("city", "period", "stores", "net", "prior_net", growth.alias("growth"))


def name_variant_review(detail: DataFrame, more_than: int = 4, examples: int = 5) -> DataFrame:
    """Product codes with many names in either name column, the most varied first."""
    known = detail.where(F.col("product_code").isNotNull())
    per_pair = known.groupBy("product_code", "product_name", "system_name").agg(
        F.count("*").alias("n"), sum0("net").alias("net"))
    codes = per_pair.groupBy("product_code").agg(
        F.count_distinct("product_name").alias("names"), F.count_distinct("system_name").alias("system_names"),
        F.sum("n").alias("rows"), F.sum("net").alias("net")).where(F.greatest("names", "system_names") > more_than)
    order = Window.orderBy(F.desc(F.greatest("names", "system_names")), "product_code")
    place = F.row_number().over(Window.partitionBy("product_code").orderBy(F.desc("n"), "system_name"))
    shown = (per_pair.where(F.col("system_name").isNotNull()).groupBy("product_code", "system_name")
             .agg(F.sum("n").alias("n")).withColumn("place", place).where(F.col("place") <= examples)
             .groupBy("product_code").agg(F.array_sort(F.collect_list(F.struct("place", "system_name"))).alias("top")))
    text = F.array_join(F.transform("top", lambda t: t["system_name"]), " | ")
    return (codes.withColumn("rank", F.row_number().over(order).cast("bigint")).join(shown, "product_code", "left")
            .select("product_code", "rank", "names", "system_names", "rows", "net", F.coalesce(text, F.lit("")).alias("examples")))


def channel_split_totals(sku: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Whether the dine-in and delivery columns of the SKU-month rows add up to the totals, per measure."""
    measures = ["qty", "gross", "net"]
    gap = {m: F.abs(F.col(m) - F.col(f"{m}_dine_in") - F.col(f"{m}_delivery")) > tolerance for m in measures}
    failing = F.lit(False)
    for m in measures:
        failing = failing | gap[m]
    sums = [F.coalesce(F.sum(f"{m}{part}"), F.lit(0.0)).alias(f"{m}{part}")
            for m in measures for part in ("", "_dine_in", "_delivery")]
    one = sku.agg(F.count("*").alias("rows"), *[F.count_if(g).alias(f"{m}_failing") for m, g in gap.items()],
                  F.count_if(failing).alias("any_failing"), *sums)
    row = lambda m, *sums: F.struct(F.lit(m).alias("measure"), F.col("rows"), F.col(f"{m}_failing").alias("failing"),
                                    *[s.cast("double").alias(n) for s, n in zip(sums, ("total", "dine_in", "delivery"), strict=True)])
    return one.select(F.inline(F.array(*[row(m, F.col(m), F.col(f"{m}_dine_in"), F.col(f"{m}_delivery")) for m in measures],
                                       row("any", *[F.lit(None)] * 3))))
