"""Audit of a duplicate detector's outputs: validation log, rate bands, decisions,
group provenance, flagged months and a review sample.

The detector itself is third-party; its outputs are inputs here and every
figure it reports is recomputed from the ticket rows where possible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reckon.functions.parse import day_of
from reckon.functions.text import clean, strip
from reckon.operators.frames import share, sum0

DECISIONS = [("keep", "Keep"), ("adjust", "Adjust"), ("tbc", "TBC")]


def issue_summary(issues: DataFrame) -> DataFrame:
    return issues.groupBy("issue_type").agg(F.count(F.lit(1)).alias("issues"),
                                            F.count_distinct("source_file").alias("files"))


def issue_list(issues: DataFrame) -> DataFrame:
    """The full validation log in a stable order."""
    return issues.orderBy(F.asc_nulls_first("issue_type"), F.asc_nulls_first("details"),
                          F.asc_nulls_first("source_file"))


def rate_range_summary(ranges: DataFrame) -> DataFrame:
    ym = strip("flight_yearmonth")
    year = F.when(F.char_length(ym) >= 7, F.substring(ym, 1, 4)).otherwise(F.lit("?"))
    rows = ranges.select(F.explode(F.array(year, F.lit("all"))).alias("year"), "rate_range",
                         "row_count", "total_amount_hkd")
    return rows.groupBy("year", "rate_range").agg(sum0("row_count").alias("rows"),
                                                  sum0("total_amount_hkd").alias("amount"))


def decision_class(c: str = "proposed_adjustment") -> F.Column:
    label = strip(c)
    expr = None
    for name, prefix in DECISIONS:
        cond = label.startswith(prefix)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("other"))


def adjustment_summary(details: DataFrame) -> DataFrame:
    """Keep/Adjust/TBC counts and the Adjust amount per source file and overall."""
    cls = decision_class()
    rows = details.select(F.explode(F.array(
        F.struct(F.lit("file").alias("level"), F.col("source_file").alias("sf")),
        F.struct(F.lit("all").alias("level"), F.lit(None).cast("string").alias("sf")))).alias("s"),
        cls.alias("cls"), "total_amount_hkd")
    g = rows.groupBy(F.col("s.level").alias("level"), F.col("s.sf").alias("source_file")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col("cls") == n).alias(n) for n in ("keep", "adjust", "tbc", "other")],
        sum0(F.when(F.col("cls") == "adjust", F.col("total_amount_hkd"))).alias("adjust_amount"))
    return g.withColumn("adjust_share", share("adjust", "rows"))


def _groups(details: DataFrame, by: list[str]) -> DataFrame:
    key = clean("duplicate_set_key")
    return details.where(key.isNotNull()).withColumn("gk", key).withColumn("d", day_of("flight_date", blank_as=""))


def group_provenance(details: DataFrame) -> DataFrame:
    """Duplicate groups by one or several files × one or several flight days."""
    g = _groups(details, []).groupBy("gk").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("source_file")).alias("files"),
        F.count_distinct("d").alias("days"))
    fc = F.when(F.col("files") > 1, "several_files").otherwise("one_file")
    dc = F.when(F.col("days") > 1, "several_days").otherwise("one_day")
    counts = g.groupBy(fc.alias("files_class"), dc.alias("days_class")).agg(
        F.count(F.lit(1)).alias("groups"), F.sum("rows").alias("rows"))
    every = details.sparkSession.createDataFrame(
        [(f, d) for f in ("one_file", "several_files") for d in ("one_day", "several_days")],
        "files_class string, days_class string")
    j = every.join(counts, ["files_class", "days_class"], "left")
    return j.select("files_class", "days_class", F.coalesce("groups", F.lit(0)).cast("bigint").alias("groups"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def flagged_by_month(tickets: DataFrame, details: DataFrame) -> DataFrame:
    """Source ticket rows against flagged rows per month, with a mark for each month.

    Rows are counted per raw date text first, so each distinct text is parsed once.
    """
    per_text = tickets.groupBy("flight_date").agg(F.count(F.lit(1)).alias("n"))
    sm = per_text.select(F.substring(day_of("flight_date"), 1, 7).alias("month"), "n")
    src = (sm.where(F.col("month").rlike(r"\A[0-9]{4}-[0-9]{2}\z"))
           .groupBy("month").agg(F.sum("n").alias("source_rows")))
    t = clean("month")
    fm = F.when(t.isNull(), F.lit("(blank)")).when(F.char_length(t) >= 7, F.substring(t, 1, 7)).otherwise(t)
    flg = details.groupBy(fm.alias("month")).agg(F.count(F.lit(1)).alias("flagged_rows"))
    j = src.join(flg, "month", "full")
    s = F.coalesce("source_rows", F.lit(0)).cast("bigint")
    f = F.coalesce("flagged_rows", F.lit(0)).cast("bigint")
    mark = (F.when(~F.col("month").rlike(r"\A[0-9]{4}-[0-9]{2}\z"), "malformed").when((s > 0) & (f == 0), "no_flags")
            .when(s == 0, "no_source").otherwise("ok"))
    return j.select("month", s.alias("source_rows"), f.alias("flagged_rows"), mark.alias("mark"))


def sample_groups(details: DataFrame, n: int = 20) -> DataFrame:
    """Per details file, the first ``n`` same-day and different-day groups in file order, all rows.

    Groups are ranked on a table of one row per group, with the rank filter
    pushed into the window so each task keeps only its first ``n`` per class.
    """
    rows = _groups(details, [])
    g = rows.groupBy("details_file", "gk").agg(F.min("row_no").alias("first_row"),
                                                F.count_distinct("d").alias("days"))
    g = g.withColumn("class", F.when(F.col("days") == 1, "same_day").otherwise("different_day"))
    ranked = (g.withColumn("group_rank", F.row_number().over(
        Window.partitionBy("details_file", "class").orderBy("first_row")))
        .where(F.col("group_rank") <= n).select("details_file", "gk", "class", "group_rank"))
    return rows.join(ranked, ["details_file", "gk"]).select(
        "details_file", "row_no", "duplicate_set_key", "class", F.col("group_rank").cast("int"), "tkt_num",
        "flight_no", "flight_date", "proposed_adjustment", "total_amount_hkd")
