"""Profiling of the sales detail: cleaning, coverage, sanity and category lists."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reckon.functions.names import is_junk
from reckon.functions.parse import month_of, month_status
from reckon.functions.text import clean, is_blank, remove_all_ws, strip
from reckon.operators.aggregate import MEASURES, month_list
from reckon.operators.frames import attach_totals, share, sum0, zero_if_null

# Merchandise categories wanted in the review (codes 11-18), as labelled.
WANTED_MERCH = ["11餐盒", "12周边-杯具", "13周边-服饰", "15周边-文具", "16周边-咖啡器具", "17周边-家居", "18周边-其他"]
# Categories already delivered elsewhere (coffee and non-coffee drinks).
DONE_CATEGORIES = ["01咖啡饮品", "02非咖啡饮品"]
# Text marking a merchandise category ("周边" means merchandise).
MERCH_HINT = "周边"


def clean_text(df: DataFrame) -> DataFrame:
    """Strip Unicode whitespace from every string column and turn empty text into NULL."""
    return df.select(*[clean(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
                       for f in df.schema.fields])


def normalize_months(detail: DataFrame) -> DataFrame:
    """Per distinct date text (NULL included): normalised month, status and rows."""
    per = detail.groupBy("date_raw").agg(F.count(F.lit(1)).alias("rows"))
    return per.select("date_raw", month_of("date_raw").alias("period"),
                      month_status("date_raw").alias("status"), "rows")


def flag_junk_names(detail: DataFrame) -> DataFrame:
    """Per distinct non-NULL product name: whether it is a placeholder, and its rows."""
    per = detail.where(F.col("product_name").isNotNull()).groupBy("product_name").agg(
        F.count(F.lit(1)).alias("rows"))
    return per.select("product_name", is_junk("product_name").alias("junk"), "rows")


def source_quality(detail: DataFrame) -> DataFrame:
    """Per source file: rows, blank keys, NULL and negative measures."""
    keys = ["store_code", "channel", "category", "product_code", "product_name"]
    return detail.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(is_blank(k)).alias(f"blank_{k}") for k in keys],
        *[F.count_if(F.col(m).isNull()).alias(f"null_{m}") for m in MEASURES],
        *[F.count_if(F.col(m) < 0).alias(f"neg_{m}") for m in MEASURES])


def calendar(spark: SparkSession, first: str = "2022-01", last: str = "2025-06") -> DataFrame:
    """The expected months as a one-column table."""
    return spark.createDataFrame([(p,) for p in month_list(first, last)], "period string")


def expected_periods(detail: DataFrame, first: str = "2022-01", last: str = "2025-06",
                     thin: int = 5) -> DataFrame:
    """Rows per expected month; 'missing', the ``thin`` thinnest months, else 'ok'."""
    counts = detail.where(F.col("period").isNotNull()).groupBy("period").agg(F.count(F.lit(1)).alias("rows"))
    cal = calendar(detail.sparkSession, first, last).join(counts, "period", "left")
    rows = F.coalesce("rows", F.lit(0))
    w = Window.orderBy(F.when(rows > 0, 0).otherwise(1), rows, "period")
    ranked = cal.select("period", rows.alias("rows"), F.row_number().over(w).alias("r"))
    return ranked.select("period", "rows", F.when(F.col("rows") == 0, "missing")
                         .when(F.col("r") <= thin, "thin").otherwise("ok").alias("status"))


def period_overlap(detail: DataFrame) -> DataFrame:
    """Months whose rows come from more than one source file."""
    per_file = detail.where(F.col("period").isNotNull()).groupBy("period", "source_file").agg(
        F.count(F.lit(1)).alias("c"))
    return (per_file.groupBy("period").agg(
        F.count_distinct("source_file").alias("n_files"),
        F.array_join(F.array_sort(F.collect_list("source_file")), "|").alias("files"),
        F.sum("c").alias("rows")).where(F.col("n_files") > 1))


def measure_sanity(detail: DataFrame) -> DataFrame:
    """One row counting blank names, negatives, all-zero rows, net > gross, zero qty with money."""
    q, g, n = (zero_if_null(m) for m in MEASURES)
    return detail.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_blank("product_name")).alias("blank_names"),
        F.count_if((q < 0) | (g < 0) | (n < 0)).alias("negative"),
        F.count_if((q == 0) & (g == 0) & (n == 0)).alias("all_zero"),
        F.count_if(n > g).alias("net_over_gross"),
        F.count_if((q == 0) & ((g != 0) | (n != 0))).alias("zero_qty_amount"))


def check_identity(detail: DataFrame, tol: float = 0.01) -> DataFrame:
    """gross − discount = net per row: violations, share, totals and residual."""
    g, d, n = zero_if_null("gross"), zero_if_null("discount"), zero_if_null("net")
    one = detail.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.abs(g - d - n) > tol).alias("violations"),
        sum0("gross").alias("gross"), sum0("discount").alias("discount"), sum0("net").alias("net"))
    return one.select(
        "rows", "violations", share("violations", "rows").alias("share"), "gross", "discount", "net",
        (F.col("gross") - F.col("discount") - F.col("net")).alias("residual"),
        F.when(F.col("gross") != 0, F.col("net") / F.col("gross")).alias("net_to_gross"))


def value_counts(df: DataFrame, col: str, label: str | None = None, k: int = 10) -> DataFrame:
    """Commonest values of ``col`` (blank as '(blank)'), top ``k`` with their share of all rows."""
    v = F.when(is_blank(col), F.lit("(blank)")).otherwise(F.col(col))
    per = df.groupBy(v.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    # The rank filter is pushed below the window, so each task keeps only its
    # top k values before the single ranking task sees them.
    top = (per.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("value"))))
           .where(F.col("rank") <= k))
    ranked = attach_totals(top, df.agg(F.count(F.lit(1)).alias("_all")))
    return ranked.select(
        F.lit(label or col).alias("column"), "value", "rows", F.col("rank").cast("int"),
        share("rows", "_all").alias("share"))


@F.pandas_udf(StringType())
def nfkc(s: pd.Series) -> pd.Series:
    """Unicode NFKC normal form (full-width letters and digits to ASCII)."""
    return s.map(lambda x: None if x is None else unicodedata.normalize("NFKC", x))


def label_norm(c) -> F.Column:
    """NFKC, all whitespace removed, lower case."""
    return F.lower(remove_all_ws(nfkc(c)))


def match_allowlist(detail: DataFrame, wanted: list[str] = WANTED_MERCH,
                    done: list[str] = DONE_CATEGORIES, hint: str = MERCH_HINT) -> DataFrame:
    """Wanted labels found exactly, nearly (same normal form) or missing; unlisted candidates.

    Only the distinct category labels reach the Python normaliser.
    """
    spark = detail.sparkSession
    labels = (detail.where(F.col("category").isNotNull()).select(F.col("category").alias("label"))
              .distinct().select("label", label_norm("label").alias("norm")))
    lists = spark.createDataFrame([(w, "wanted") for w in wanted] + [(d, "done") for d in done],
                                  "label string, kind string").select(
        "label", "kind", label_norm("label").alias("norm"))
    wanted_df = lists.where(F.col("kind") == "wanted")
    j = wanted_df.alias("w").join(labels.alias("d"), F.col("w.norm") == F.col("d.norm"), "left")
    wanted_rows = j.groupBy(F.col("w.label").alias("label")).agg(
        F.bool_or(F.col("d.label") == F.col("w.label")).alias("exact"),
        F.count(F.col("d.label")).alias("n"),
        F.array_sort(F.collect_list(F.col("d.label"))).alias("found"))
    wanted_out = wanted_rows.select(
        "label", F.lit("wanted").alias("kind"),
        F.when(F.coalesce("exact", F.lit(False)), "exact").when(F.col("n") > 0, "near")
        .otherwise("missing").alias("status"),
        F.when(F.col("n") > 0, F.array_join("found", "|")).alias("data_labels"))
    listed_norms = lists.select("norm").distinct()
    cands = (labels.join(listed_norms, "norm", "left_anti").where(F.col("label").contains(hint))
             .select("label", F.lit("candidate").alias("kind"), F.lit("candidate").alias("status"),
                     F.col("label").alias("data_labels")))
    return wanted_out.unionByName(cands)


def category_code(c) -> F.Column:
    """Leading ASCII digits of the stripped label, NULL when there are none."""
    d = F.regexp_extract(strip(c), r"\A([0-9]+)", 1)
    return F.when(d != "", d)


def category_code_gaps(detail: DataFrame, wanted: list[str] = WANTED_MERCH,
                       done: list[str] = DONE_CATEGORIES) -> DataFrame:
    """Category codes inside the wanted range that are on neither list."""
    import re
    wc = [re.match(r"[0-9]+", w).group(0) for w in wanted]
    dc = [re.match(r"[0-9]+", d).group(0) for d in done]
    lo, hi = min(wc), max(wc)
    per = (detail.where(F.col("category").isNotNull())
           .select(category_code("category").alias("code"), strip("category").alias("label"))
           .where(F.col("code").isNotNull())
           .groupBy("code", "label").agg(F.count(F.lit(1)).alias("c")))
    g = per.groupBy("code").agg(F.array_join(F.array_sort(F.collect_list("label")), "|").alias("labels"),
                                F.sum("c").alias("rows"))
    status = (F.when(F.col("code").isin(wc), "wanted").when(F.col("code").isin(dc), "done")
              .when((F.col("code") >= lo) & (F.col("code") <= hi), "gap").otherwise("outside"))
    return g.select("code", "labels", "rows", status.alias("status"))
