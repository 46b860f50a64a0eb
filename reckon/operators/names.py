"""Product and store naming: resolution, history and quality review.

Every operator is a grouped aggregate keyed by product code.  The detail is
first reduced by hash aggregates over keys (naming combinations per month,
rows and net per month), which combine map-side before the shuffle, so a
catch-all code holding a large share of all rows never gathers its rows in
one task; latest-value picks, whose state holds text, then run on the
reduced table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reckon.functions.names import is_good_name, is_junk, latest
from reckon.functions.text import is_blank
from reckon.operators.frames import attach_totals, stack_columns, sum0


def _name_picks(code_rows: DataFrame) -> list[Column]:
    """Aggregates choosing a code's name: latest good product_name, then system_name."""
    p = F.col("period")
    return [
        latest(F.col("product_name"), p, is_good_name("product_name")).alias("_pn"),
        latest(F.col("system_name"), p, is_good_name("system_name")).alias("_sn"),
    ]


def _name_columns() -> list[Column]:
    return [
        F.coalesce(F.col("_pn.v"), F.col("_sn.v")).alias("name"),
        F.when(F.col("_pn").isNotNull(), F.lit("product_name"))
        .when(F.col("_sn").isNotNull(), F.lit("system_name"))
        .otherwise(F.lit("none")).alias("source"),
        F.coalesce(F.col("_pn.p"), F.col("_sn.p")).alias("name_period"),
    ]


def _name_combinations(detail: DataFrame) -> DataFrame:
    """Distinct (product_code, period, product_name, system_name) of coded rows.

    A hash aggregate over keys only: it shrinks the detail to its naming
    combinations before any aggregate that keeps text in its state (which
    Spark must run as a sort-based aggregate).
    """
    return (detail.where(F.col("product_code").isNotNull())
            .select("product_code", "period", "product_name", "system_name").distinct())


def resolve_names(detail: DataFrame) -> DataFrame:
    """One name per non-NULL product_code: (product_code, name, source, name_period).

    The latest good product_name by period (ties to the larger name), else the
    latest good system_name, else NULL with source 'none'.  Rows without a
    period never name a code.
    """
    combos = _name_combinations(detail)
    return combos.groupBy("product_code").agg(*_name_picks(combos)).select("product_code", *_name_columns())


def latest_attributes(detail: DataFrame, key: str = "store_code",
                      attrs: tuple[str, ...] = ("store_name", "city", "company")) -> DataFrame:
    """Per non-NULL key, the latest non-NULL value of each attribute on its own."""
    p = F.col("period")
    return (detail.where(F.col(key).isNotNull() & p.isNotNull()).select(key, "period", *attrs).distinct()
            .groupBy(key)
            .agg(*[latest(F.col(a), p).alias(a) for a in attrs])
            .select(key, *[F.col(f"{a}.v").alias(a) for a in attrs]))


def name_history(detail: DataFrame) -> DataFrame:
    """Each (code, product_name, system_name) with its first/last month, months, rows, net.

    Rows are first summed per month with a hash aggregate; month ranges are
    then taken over that much smaller table.
    """
    keys = ["product_code", "product_name", "system_name"]
    per_month = (detail.where(F.col("product_code").isNotNull()).groupBy(*keys, "period")
                 .agg(F.count(F.lit(1)).alias("rows"), sum0("net").alias("net")))
    return per_month.groupBy(*keys).agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period"),
        F.count("period").alias("months"), F.sum("rows").alias("rows"), F.sum("net").alias("net"))


def _per_code_flags(detail: DataFrame) -> DataFrame:
    return (detail.where(F.col("product_code").isNotNull()).groupBy("product_code").agg(
        F.bool_or(~is_blank("product_name")).alias("has_name"),
        F.bool_or(~is_blank("system_name")).alias("has_system"),
        F.bool_or(is_good_name("product_name")).alias("good"),
        F.bool_or(is_good_name("system_name")).alias("good_system"),
        F.count(F.lit(1)).alias("rows"),
        sum0("net").alias("net")))


def name_coverage(detail: DataFrame) -> DataFrame:
    """One row: how codes are named and the net of codes with only a system name or none."""
    c = _per_code_flags(detail)
    system_only = F.col("has_system") & ~F.col("has_name")
    neither = ~F.col("has_system") & ~F.col("has_name")
    return c.agg(
        F.count(F.lit(1)).alias("codes"),
        F.count_if("has_name").alias("with_name"),
        F.count_if("has_system").alias("with_system"),
        F.count_if(system_only).alias("system_only"),
        F.coalesce(F.sum(F.when(system_only, F.col("net"))), F.lit(0.0)).alias("system_only_net"),
        F.count_if(neither).alias("neither"),
        F.coalesce(F.sum(F.when(neither, F.col("net"))), F.lit(0.0)).alias("neither_net"),
        F.count_if(~F.col("good") & F.col("has_system")).alias("no_good_but_system"),
    )


def name_recovery(detail: DataFrame, master: DataFrame) -> DataFrame:
    """Codes without a good name, split by what rescues them: system name, master, nothing."""
    from reckon.functions.text import clean
    from reckon.operators.joins import lookup_join

    c = _per_code_flags(detail).where(~F.col("good"))
    good_master = (master.select(clean("code").alias("m_code"), F.col("name"))
                   .where(F.col("m_code").isNotNull())
                   .groupBy("m_code").agg(F.bool_or(is_good_name("name")).alias("m_good"))
                   .where("m_good"))
    j = lookup_join(c, good_master, F.col("product_code") == F.col("m_code"), "left")
    by_master = ~F.col("good_system") & F.col("m_code").isNotNull()
    unnamed = ~F.col("good_system") & F.col("m_code").isNull()
    return j.agg(
        F.count(F.lit(1)).alias("no_good_name"),
        F.count_if("good_system").alias("by_system"),
        F.count_if(by_master).alias("by_master"),
        F.count_if(unnamed).alias("unnamed"),
        F.coalesce(F.sum(F.when(unnamed, F.col("net"))), F.lit(0.0)).alias("unnamed_net"),
    )


def _code_values(detail: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """(column, product_code, value, net) for each row and name column."""
    return stack_columns(detail.where(F.col("product_code").isNotNull()),
                         columns, ["product_code", "net"], name="column", value="value")


def name_stability(detail: DataFrame, columns: tuple[str, ...] = ("product_name", "system_name")) -> DataFrame:
    """Per name column: codes, codes with several values, largest and mean values per code."""
    per_code = (_code_values(detail, columns).where(F.col("value").isNotNull())
                .groupBy("column", "product_code").agg(F.count_distinct("value").alias("n")))
    return per_code.groupBy("column").agg(
        F.count(F.lit(1)).alias("codes"), F.count_if(F.col("n") > 1).alias("multi"),
        F.max("n").alias("max_values"), F.avg("n").alias("mean_values"))


def variant_leaders(detail: DataFrame, columns: tuple[str, ...] = ("product_name", "system_name"),
                    more_than: int = 5, k: int = 5, examples: int = 3) -> DataFrame:
    """Codes with the most distinct values per name column, with rows, net and top values."""
    per_value = (_code_values(detail, columns).where(F.col("value").isNotNull())
                 .groupBy("column", "product_code", "value").agg(F.count(F.lit(1)).alias("n")))
    leaders = (per_value.groupBy("column", "product_code").agg(F.count(F.lit(1)).alias("variants"))
               .where(F.col("variants") > more_than)
               .withColumn("rank", F.row_number().over(
                   Window.partitionBy("column").orderBy(F.desc("variants"), F.asc("product_code"))))
               .where(F.col("rank") <= k))
    top_values = (per_value.join(leaders.select("column", "product_code"), ["column", "product_code"], "left_semi")
                  .withColumn("r", F.row_number().over(
                      Window.partitionBy("column", "product_code").orderBy(F.desc("n"), F.asc("value"))))
                  .where(F.col("r") <= examples)
                  .groupBy("column", "product_code")
                  .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("r", "value"))),
                                                lambda s: s["value"]), "|").alias("examples")))
    totals = (detail.where(F.col("product_code").isNotNull())
              .join(leaders.select("product_code").distinct(), "product_code", "left_semi")
              .groupBy("product_code").agg(F.count(F.lit(1)).alias("rows"), sum0("net").alias("net")))
    return (leaders.join(totals, "product_code").join(top_values, ["column", "product_code"])
            .select("column", "product_code", F.col("rank").cast("int"), "variants", "rows", "net", "examples"))


def junk_report(detail: DataFrame, k: int = 20) -> DataFrame:
    """Commonest junk names with codes, rows and net; codes whose latest name is junk."""
    junk = (detail.where(F.col("product_name").isNotNull() & is_junk("product_name"))
            .groupBy("product_name").agg(F.count_distinct("product_code").alias("codes"),
                                         F.count(F.lit(1)).alias("rows"), sum0("net").alias("net"))
            .withColumn("rank", F.row_number().over(
                Window.partitionBy().orderBy(F.desc("rows"), F.asc("product_name"))))
            .where(F.col("rank") <= k))
    latest_names = (_name_combinations(detail).groupBy("product_code")
                    .agg(latest(F.col("product_name"), F.col("period")).alias("l")))
    count = latest_names.agg(F.count_if(is_junk("l.v")).alias("latest_junk_codes"))
    return attach_totals(junk, count).select(
        "product_name", F.col("rank").cast("int"), "codes", "rows", "net", "latest_junk_codes")


def column_agreement(detail: DataFrame, a: str = "product_name", b: str = "system_name") -> DataFrame:
    """Row share where a equals b, differs, only one is present, or both are NULL."""
    cls = (F.when(F.col(a).isNull() & F.col(b).isNull(), "both_null")
           .when(F.col(b).isNull(), "only_a").when(F.col(a).isNull(), "only_b")
           .when(F.col(a) == F.col(b), "equal").otherwise("different"))
    counts = detail.groupBy(cls.alias("class")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("class", "rows", (F.col("rows") / F.sum("rows").over(Window.partitionBy())).alias("share"))


def name_review(detail: DataFrame) -> DataFrame:
    """Per code the naming status and review facts.

    The detail is first reduced by a hash aggregate to one row per (code,
    period, names, category) with rows and net; every per-code figure is
    then computed from that reduced table in one grouped pass.
    """
    combos = (detail.where(F.col("product_code").isNotNull())
              .groupBy("product_code", "period", "product_name", "system_name", "category")
              .agg(F.count(F.lit(1)).alias("n"), sum0("net").alias("net_part")))
    pn = F.col("product_name")
    g = combos.groupBy("product_code").agg(
        *_name_picks(combos),
        F.count_distinct(F.when(is_good_name(pn), pn)).alias("good_names"),
        F.count_distinct(F.when(pn.isNotNull() & is_junk(pn), pn)).alias("junk_names"),
        F.max("category").alias("category"),
        F.coalesce(F.sum(F.when(pn.isNull(), F.col("n"))), F.lit(0)).alias("blank_rows"),
        F.sum("n").alias("rows"),
        F.count_distinct("period").alias("months"),
        F.min("period").alias("first_period"), F.max("period").alias("last_period"),
        sum0("net_part").alias("net"))
    g = g.select("*", *_name_columns())
    status = (F.when(F.col("source") == "none", "no_name")
              .when(F.col("source") == "system_name", "system_fallback")
              .when(F.col("good_names") > 1, "several_names")
              .when(F.col("junk_names") > 0, "has_junk").otherwise("normal"))
    return g.select("product_code", status.alias("status"), F.col("name").alias("chosen_name"),
                    F.col("source").alias("name_source"), "good_names", "junk_names", "category",
                    "blank_rows", "rows", "months", "first_period", "last_period", "net")


def review_queue(review: DataFrame) -> DataFrame:
    """Codes that need a reviewer, largest net first."""
    return review.where(F.col("status") != "normal").orderBy(F.desc("net"), F.asc("product_code"))


def status_totals(review: DataFrame) -> DataFrame:
    """Codes and net per naming status."""
    return review.groupBy("status").agg(F.count(F.lit(1)).alias("codes"), sum0("net").alias("net"))
