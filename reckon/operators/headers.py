"""Header dictionaries of ticket extracts: merging, auditing and renaming.

Ticket files disagree on header spelling.  An alias dictionary maps
upper-cased aliases to canonical names; whether a file *has* a column is read
from its header row, kept apart from whether a value is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reckon.functions.text import strip
from reckon.operators.joins import lookup_join

# Columns every ticket extract must carry.
REQUIRED_COLUMNS = ["TKT_NUM", "FLIGHT_NO", "FLIGHT_DATE", "TKT_SET_NUM", "PSR_CURRENCY",
                    "ORIGINAL PSR CURR", "PSR AMT", "ORIGINAL PSR AMT"]
COUPON = "COUPON_NUMBER"
YEARMONTH = "Flight YearMonth"
GAP_COLUMNS = ["Days Gap", "Gap Days 2"]
COLLECTED_RAW = "collected tax"
LOCK_PREFIX = "~$"
OUTPUT_MARK = "duplicate_analysis"


def excluded_reason(name: Column) -> Column:
    """'lock' for spreadsheet lock files, 'output' for earlier detector outputs, else NULL."""
    return (F.when(name.startswith(LOCK_PREFIX), F.lit("lock"))
            .when(F.lower(name).contains(OUTPUT_MARK), F.lit("output")))


def readable(df: DataFrame, col: str = "source_file") -> DataFrame:
    """Drop rows of lock files and earlier outputs."""
    return df.where(excluded_reason(F.col(col)).isNull())


def alias_lookup(aliases: DataFrame) -> DataFrame:
    """(key, canonical): per upper-cased stripped alias, the target of the first source.

    Sources compare alphabetically; a source with several targets for one key
    gives its smallest stripped target.
    """
    a = aliases.select(F.upper(strip("alias")).alias("key"), F.col("source"),
                       strip("canonical").alias("canonical")).distinct()
    first = a.groupBy("key").agg(F.min(F.struct("source", "canonical")).alias("f"))
    return first.select("key", F.col("f.canonical").alias("canonical"))


def merge_aliases(aliases: DataFrame) -> DataFrame:
    """One row per alias key: winning canonical, sources, all targets, conflict flag."""
    a = aliases.select(F.upper(strip("alias")).alias("alias"), F.col("source"),
                       strip("canonical").alias("target")).distinct()
    g = a.groupBy("alias").agg(
        F.min(F.struct("source", "target")).alias("f"),
        F.count_distinct("source").cast("int").alias("n_sources"),
        F.array_sort(F.collect_set("target")).alias("targets"))
    return g.select("alias", F.col("f.target").alias("canonical"), "n_sources",
                    F.array_join("targets", "|").alias("targets"), (F.size("targets") > 1).alias("conflict"))


def renamed_headers(headers: DataFrame, aliases: DataFrame) -> DataFrame:
    """Header rows with ``renamed``: the alias target of the upper-cased header, else the stripped header."""
    h = headers.withColumn("_key", F.upper(strip("header")))
    j = lookup_join(h, alias_lookup(aliases), F.col("_key") == F.col("key"), "left")
    return j.select(*headers.columns, F.coalesce(F.col("canonical"), strip("header")).alias("renamed"))


def file_columns(headers: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per file: the set of renamed headers and of lower-cased stripped raw headers."""
    r = renamed_headers(headers, aliases)
    return r.groupBy("source_file").agg(
        F.collect_set("renamed").alias("names"),
        F.collect_set(F.lower(strip("header"))).alias("raw_lower"))


def has_column(name: str) -> Column:
    return F.array_contains(F.col("names"), name)


def file_flags(headers: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per file: which of the columns the audit relies on exist."""
    fc = file_columns(headers, aliases)
    return fc.select(
        "source_file",
        has_column(COUPON).alias("has_coupon"),
        has_column(YEARMONTH).alias("has_yearmonth"),
        has_column(GAP_COLUMNS[0]).alias("has_gap"),
        has_column(GAP_COLUMNS[1]).alias("has_gap_alt"),
        has_column("PSR AMT").alias("has_psr_amt"),
        has_column("ORIGINAL PSR AMT").alias("has_orig_psr_amt"),
        has_column("Collected Tax").alias("has_collected_tax"))


def audit_aliases(headers: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each header matched exactly, only after upper-casing, or unmapped; colliding targets."""
    look = alias_lookup(aliases)
    known_alias = (aliases.select(strip("alias").alias("name"), F.upper(strip("alias")).alias("key")).distinct()
                   .join(look, "key").select("name", "canonical", F.lit(0).alias("pref")))
    known_canon = aliases.select(strip("canonical").alias("name"), strip("canonical").alias("canonical"),
                                 F.lit(1).alias("pref")).distinct()
    known = known_alias.unionByName(known_canon)
    h = readable(headers).withColumn("_t", strip("header"))
    exact = (h.join(known, h["_t"] == known["name"], "left")
             .groupBy(*headers.columns).agg(F.min(F.struct("pref", "canonical")).alias("e")))
    upper = (exact.withColumn("_u", F.upper(strip("header")))
             .join(known.select(F.upper("name").alias("_n"), "pref", "canonical"),
                   F.col("_u") == F.col("_n"), "left")
             .groupBy(*headers.columns, "e").agg(F.min(F.struct("pref", "canonical")).alias("u")))
    status = (F.when(F.col("e.canonical").isNotNull(), "exact")
              .when(F.col("u.canonical").isNotNull(), "upper").otherwise("unmapped"))
    target = F.coalesce(F.col("e.canonical"), F.col("u.canonical"))
    out = upper.select("source_file", "position", "header", status.alias("status"), target.alias("target"))
    counts = out.where(F.col("target").isNotNull()).groupBy("source_file", "target").agg(
        F.count(F.lit(1)).alias("_n"))
    return (out.join(counts, ["source_file", "target"], "left")
            .select("source_file", "position", "header", "status", "target",
                    F.coalesce(F.col("_n") > 1, F.lit(False)).alias("collides")))


def intake_schema(headers: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per readable file: missing required columns, optional ones present, amount fallback."""
    fc = file_columns(readable(headers), aliases)
    req = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    missing = F.filter(req, lambda c: ~F.array_contains(F.col("names"), c))
    gaps = F.filter(F.array(*[F.lit(c) for c in GAP_COLUMNS]), lambda c: F.array_contains(F.col("names"), c))
    has_collected = F.array_contains(F.col("raw_lower"), COLLECTED_RAW)
    return fc.select(
        "source_file", F.array_join(missing, "|").alias("missing"), F.size(missing).cast("int").alias("n_missing"),
        has_column(COUPON).alias("has_coupon"), has_column(YEARMONTH).alias("has_yearmonth"),
        has_collected.alias("has_collected"), F.array_join(gaps, "|").alias("gap_cols"),
        (~has_column("PSR AMT") & has_collected).alias("amount_fallback"))
