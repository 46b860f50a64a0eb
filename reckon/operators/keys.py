"""Duplicate, grain and key analysis of the sales detail.

Most measures here are distinct counts over the product key.  Keys hardly
repeat within a month, so rows are first brought together by store and product
code, which are part of every key; all finer groupings then need no further
shuffle, and no task holds the keys of more rows than its own partition has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reckon.functions.text import is_blank
from reckon.operators.aggregate import KEY, MEASURES, SHEET_ROW_CAP
from reckon.operators.frames import attach_totals, count_values, distinct_counts, gather_equal, net0, share, sum0
from reckon.operators.mapping import map_key, usable_map
from reckon.operators.joins import lookup_join

TEXT_COLUMNS = ["period", "date_raw", "store_name", "store_code", "city", "company", "channel",
                "product_code", "category", "product_name", "system_name", "spec"]
# Part of every grouping of product keys; rows equal on these are brought together once.
PRODUCT_IN_STORE = ["store_code", "product_code"]
# Activity buckets of a product key, by number of active months.
ACTIVITY_BUCKETS = [("1", 1, 1), ("2-3", 2, 3), ("4-6", 4, 6), ("7-12", 7, 12), ("13+", 13, None)]


def key_struct(cols: list[str] = KEY) -> Column:
    """The product key as one struct, so tuples containing NULL still count."""
    return F.struct(*[F.col(c) for c in cols])


def key_months(detail: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Rows per (KEY, period[, extra]) — the reduced table most analyses start from."""
    return gather_equal(detail, PRODUCT_IN_STORE).groupBy(*KEY, "period", *(extra or [])).agg(F.count(F.lit(1)).alias("c"))


def key_cardinality(detail: DataFrame) -> DataFrame:
    """Rows and distinct dimensions, keys and key-months, overall and per source file.

    Keys and key-months are counted by grouping in steps from fine to coarse,
    where each step adds up what the one before has counted.
    """
    def totals(per_key: DataFrame, scope: Column) -> DataFrame:
        return per_key.groupBy(scope.alias("scope")).agg(
            F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("keys"), F.sum("months").alias("key_months"))

    counted = [F.sum("c").alias("rows"), F.count(F.lit(1)).alias("months")]
    in_files = key_months(detail, ["source_file"]).groupBy(*KEY, "source_file").agg(*counted)
    overall = key_months(detail).groupBy(*KEY).agg(*counted)
    keys = totals(in_files, F.col("source_file")).unionByName(totals(overall, F.lit("overall")))

    names = {"store_code": "stores", "channel": "channels", "category": "categories", "product_code": "codes",
             "product_name": "names"}
    values = count_values(detail, "source_file", names)
    dims = (values.groupBy(F.col("source_file").alias("of")).agg(*distinct_counts(names)).unionByName(
        values.select("column", "value").distinct().groupBy(F.lit("overall").alias("of")).agg(*distinct_counts(names))))
    return keys.join(dims, F.col("scope").eqNullSafe(F.col("of"))).select(
        "scope", "rows", *names.values(), "keys", "key_months")


def approx_key_cardinality(detail: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: HyperLogLog estimates of distinct keys and codes, exact rows.

    One pass, no shuffle of distinct values: sketches merge map-side.  With
    ``rsd`` 1% the estimates stay well inside a 5% error band.
    """
    return (detail.where(F.col("period").isNotNull()).groupBy("period").agg(
        F.approx_count_distinct(key_struct(), rsd).alias("keys"),
        F.approx_count_distinct("product_code", rsd).alias("codes"),
        F.count(F.lit(1)).alias("rows")))


def duplicate_groups(detail: DataFrame, cols: list[str]) -> DataFrame:
    """Groups of rows equal on ``cols``, which include the product key (NULL equals NULL), with their count c."""
    return gather_equal(detail, PRODUCT_IN_STORE).groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))


def duplicate_presets(detail: DataFrame) -> dict[str, list[str]]:
    return {
        "all_but_file": [c for c in detail.columns if c != "source_file"],
        "key_period_measures": KEY + ["period"] + MEASURES,
    }


def duplicate_summary(detail: DataFrame) -> DataFrame:
    """Per equality preset: repeated groups, excess rows and the net they double count.

    Rows equal in every column are also equal in fewer, so the coarser preset
    adds up the groups of the finer one and the raw rows are shuffled once.
    """
    out, groups = None, None
    for preset, cols in duplicate_presets(detail).items():
        groups = duplicate_groups(detail, cols) if groups is None else groups.groupBy(*cols).agg(F.sum("c").alias("c"))
        r = groups.where(F.col("c") > 1).agg(F.lit(preset).alias("preset"), F.count(F.lit(1)).alias("groups"),
                  F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("excess_rows"),
                  sum0((F.col("c") - 1) * net0()).alias("excess_net"))
        out = r if out is None else out.unionByName(r)
    return out


def duplicates_by_period(detail: DataFrame, k: int = 12) -> DataFrame:
    """Months ranked by exactly repeated rows, with the month's share and net at stake.

    Rows without a month are dropped after ranking, where they come last, so
    that a report shuffles the detail once for this and for ``duplicate_summary``.
    """
    cols = duplicate_presets(detail)["all_but_file"]
    per = duplicate_groups(detail, cols).groupBy("period").agg(
        F.sum("c").alias("month_rows"),
        F.sum(F.col("c") - 1).alias("excess_rows"),
        sum0((F.col("c") - 1) * net0()).alias("excess_net"))
    ranked = (per.withColumn("rank", F.row_number().over(
                  Window.orderBy(F.col("period").isNull(), F.desc("excess_rows"), F.asc("period"))))
              .where((F.col("rank") <= k) & (F.col("excess_rows") > 0) & F.col("period").isNotNull()))
    return ranked.select("period", F.col("rank").cast("int"), "excess_rows", "month_rows",
                         share("excess_rows", "month_rows").alias("share"), "excess_net")


def key_multiplicity(detail: DataFrame) -> DataFrame:
    """Rows per key-month: count, mean, interpolated 99th percentile and maximum.

    ``percentile`` keeps a value→frequency map; row counts take few distinct
    values, so the state stays small however many key-months there are.
    """
    g = key_months(detail)
    return g.agg(F.count(F.lit(1)).alias("key_months"), F.avg("c").alias("mean_rows"),
                 F.percentile("c", 0.99).alias("p99_rows"), F.max("c").alias("max_rows"))


def approx_key_multiplicity(detail: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """As key_multiplicity, with a Greenwald-Khanna 99th percentile (rank error 1/accuracy)."""
    g = key_months(detail)
    return g.agg(F.count(F.lit(1)).alias("key_months"), F.avg("c").alias("mean_rows"),
                 F.max("c").alias("max_rows"),
                 F.percentile_approx("c", 0.99, accuracy).cast("double").alias("p99_rows"))


def upper_median(df: DataFrame, col: str, out: str = "m") -> DataFrame:
    """One row: the element at index floor(n/2) of ``col`` sorted ascending."""
    w = Window.orderBy(F.col(col))
    ranked = df.select(F.col(col), (F.row_number().over(w) - 1).alias("_i"),
                       F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"))
    return ranked.where(F.col("_i") == F.floor(F.col("_n") / 2)).select(F.col(col).alias(out))


def grain_by_period(detail: DataFrame, factor: float = 1.8) -> DataFrame:
    """Per month: rows, keys, rows per key and distinct dates, specs and names; flags outliers.

    Both sides of the join and the median step have one row per month.
    """
    dated = detail.where(F.col("period").isNotNull())
    names = {"date_raw": "dates", "spec": "specs", "system_name": "system_names", "store_name": "store_names"}
    values = count_values(dated, "period", names).groupBy("period").agg(*distinct_counts(names))
    # Only ``values`` leaves out rows without a month: the key-months stay those that other measures use.
    months = key_months(detail).groupBy("period").agg(F.sum("c").alias("rows"), F.count(F.lit(1)).alias("keys"))
    per = (months.join(values.withColumnRenamed("period", "of"), F.col("period").eqNullSafe(F.col("of"))).withColumn("rows_per_key", F.col("rows") / F.col("keys")))
    m = upper_median(per, "rows_per_key")
    return attach_totals(per, m).select(
        "period", "rows", "keys", "rows_per_key", "dates", "specs", "system_names", "store_names",
        (F.col("rows_per_key") > F.lit(factor) * F.col("m")).alias("flagged"))


def grain_diagnosis(detail: DataFrame, grain: DataFrame | None = None) -> DataFrame:
    """For flagged months: distinct full text tuples ÷ rows and the diagnosis.

    ``grain`` has one row per month, so its flagged months are broadcast and only their rows are shuffled.
    """
    grain = grain if grain is not None else grain_by_period(detail)
    flagged = grain.where("flagged").select("period")
    rows = detail.join(F.broadcast(flagged), "period", "left_semi")
    tuples = gather_equal(rows, TEXT_COLUMNS).groupBy(*TEXT_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    per = tuples.groupBy("period").agg(F.sum("c").alias("rows"), F.count(F.lit(1)).alias("tuples"))
    ratio = F.col("tuples") / F.col("rows")
    return per.select("period", "rows", "tuples", ratio.alias("ratio"),
                      F.when(ratio >= 0.95, "split_by_other_dims").when(ratio <= 0.5, "transaction_level")
                      .otherwise("mixed").alias("diagnosis"))


def nested_counts(df: DataFrame, plans: dict[str, list[str]]) -> DataFrame:
    """One row: the number of distinct tuples of each plan's columns.

    Every plan's columns must be among those of the plan before it, so that
    each step groups the result of the last one and carries its counts along.
    """
    done: list[str] = []
    for name, cols in plans.items():
        df = df.groupBy(*cols).agg(F.lit(1).alias(name), *[F.sum(p).alias(p) for p in done])
        done.append(name)
    return df.agg(*[F.coalesce(F.sum(p), F.lit(0)).cast("bigint").alias(p) for p in done])


def compare_groupings(detail: DataFrame, mapping: DataFrame, cap: int = SHEET_ROW_CAP) -> DataFrame:
    """Output rows of alternative grouping keys A-F against the sheet row cap."""
    keys = key_months(detail)
    own = nested_counts(keys, {
        "A": ["store_code", "channel", "category", "product_code", "product_name", "period"],
        "B": ["store_code", "channel", "category", "product_code", "period"],
        "C": ["store_code", "channel", "product_code", "period"],
        "D": ["store_code", "product_code", "period"],
    })
    j = lookup_join(keys.withColumn("_k", map_key("channel")), usable_map(mapping), F.col("_k") == F.col("map_key"), "left")
    mapped = nested_counts(j.withColumn("mapped", F.coalesce("map_target", F.lit("(unmapped)"))), {
        "E": ["store_code", "mapped", "category", "product_code", "product_name", "period"],
        "F": ["store_code", "mapped", "category", "product_code", "period"],
    })
    long = attach_totals(own, mapped).select(F.explode(F.array(*[
        F.struct(F.lit(p).alias("plan"), F.col(p).alias("rows"), F.col("A").alias("a")) for p in "ABCDEF"
    ])).alias("x")).select("x.*")
    return long.select("plan", "rows", (F.col("rows") <= cap).alias("fits"),
                       (F.lit(1.0) - F.try_divide(F.col("rows").cast("double"), F.col("a"))).alias("saving"))


def _per_key_activity(detail: DataFrame) -> DataFrame:
    per = gather_equal(detail, PRODUCT_IN_STORE).groupBy(*KEY).agg(F.count_distinct("period").alias("active"), sum0("net").alias("net"))
    return per.where(F.col("active") > 0)


def _bucket_of(active: Column) -> Column:
    expr = None
    for name, lo, hi in ACTIVITY_BUCKETS:
        cond = active >= lo if hi is None else active.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def _bucket_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(n, i) for i, (n, _, _) in enumerate(ACTIVITY_BUCKETS)],
                                 "bucket string, ord int")


def long_tail(detail: DataFrame) -> DataFrame:
    """Keys and net per activity bucket (1, 2-3, 4-6, 7-12, 13+ months), empty buckets included."""
    per = _per_key_activity(detail)
    hist = per.groupBy(_bucket_of(F.col("active")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("keys"), sum0("net").alias("net"))
    allb = _bucket_table(detail.sparkSession).join(hist, "bucket", "left")
    tot = Window.partitionBy()
    keys = F.coalesce("keys", F.lit(0))
    net = F.coalesce("net", F.lit(0.0))
    return allb.select("bucket", keys.alias("keys"), net.alias("net"),
                       share(keys, F.sum(keys).over(tot)).alias("key_share"),
                       F.when(F.sum(net).over(tot) != 0, net / F.sum(net).over(tot)).alias("net_share"))


def retention_curve(detail: DataFrame, cap: int = SHEET_ROW_CAP) -> DataFrame:
    """For each non-empty bucket's smallest activity n: keys and net kept by 'active >= n'."""
    per = _per_key_activity(detail)
    by_active = per.groupBy("active").agg(F.count(F.lit(1)).alias("keys"), sum0("net").alias("net"))
    tail = Window.orderBy(F.desc("active")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    cum = by_active.select(
        "active", F.sum("keys").over(tail).alias("keys_kept"), F.sum("net").over(tail).alias("net_kept"),
        F.sum("keys").over(everything).alias("all_keys"), F.sum("net").over(everything).alias("all_net"))
    firsts = by_active.groupBy(_bucket_of(F.col("active")).alias("bucket")).agg(F.min("active").alias("n"))
    j = firsts.join(cum, firsts["n"] == cum["active"])
    return j.select("bucket", F.col("n").cast("bigint"), "keys_kept",
                    share("keys_kept", "all_keys").alias("key_share"),
                    F.when(F.col("all_net") != 0, F.col("net_kept") / F.col("all_net")).alias("net_share"),
                    (F.col("keys_kept") <= cap).alias("fits"))


def blank_key_impact(detail: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """Per key column: blank rows, their measure sums and share of total net."""
    aggs = [sum0("net").alias("_total_net")]
    for k in keys:
        b = is_blank(k)
        aggs.append(F.count_if(b).alias(f"{k}__rows"))
        aggs += [sum0(F.when(b, F.col(m))).alias(f"{k}__{m}") for m in MEASURES]
    one = detail.agg(*aggs)
    long = one.select("_total_net", F.explode(F.array(*[
        F.struct(F.lit(k).alias("column"), F.col(f"{k}__rows").alias("rows"),
                 *[F.col(f"{k}__{m}").alias(m) for m in MEASURES]) for k in keys])).alias("x"))
    return long.select("x.*", F.when(F.col("_total_net") != 0, F.col("x.net") / F.col("_total_net"))
                       .alias("net_share"))


def backfill_potential(detail: DataFrame) -> DataFrame:
    """Codes whose missing names could be filled from other rows, and codes never named."""
    per = (detail.where(F.col("product_code").isNotNull()).groupBy("product_code").agg(
        F.count_if(F.col("product_name").isNull()).alias("null_rows"),
        F.count_if(F.col("product_name").isNotNull()).alias("named_rows"),
        F.count(F.lit(1)).alias("rows"), sum0("net").alias("net")))
    fillable = (F.col("null_rows") > 0) & (F.col("named_rows") > 0)
    orphan = F.col("named_rows") == 0
    return per.agg(
        F.count(F.lit(1)).alias("codes"),
        F.count_if(fillable).alias("fillable"),
        F.coalesce(F.sum(F.when(fillable, F.col("null_rows"))), F.lit(0)).alias("fillable_rows"),
        F.count_if(orphan).alias("orphans"),
        F.coalesce(F.sum(F.when(orphan, F.col("rows"))), F.lit(0)).alias("orphan_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("net"))), F.lit(0.0)).alias("orphan_net"))


def attribute_drift(detail: DataFrame, attrs: tuple[str, ...] = ("product_name", "category")) -> DataFrame:
    """Codes whose attribute drifts, blank-beside-one-value apart from real drift, per scope.

    Rows are reduced to the distinct attributes of each file and code before
    they are spread over scopes and attributes.
    """
    coded = detail.where(F.col("product_code").isNotNull()).select("source_file", "product_code", *attrs).distinct()
    vals = coded.select(
        "product_code",
        F.explode(F.array(F.lit("overall"), F.col("source_file"))).alias("scope"),
        F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"),
                                     F.when(is_blank(a), F.lit("")).otherwise(F.col(a)).alias("value"))
                            for a in attrs])).alias("x"))
    distinct_vals = vals.select("scope", "x.attribute", "product_code", "x.value").distinct()
    per_code = distinct_vals.groupBy("scope", "attribute", "product_code").agg(
        F.count(F.lit(1)).alias("n"), F.bool_or(F.col("value") == "").alias("has_blank"))
    blank_only = (F.col("n") == 2) & F.col("has_blank")
    return per_code.groupBy("scope", "attribute").agg(
        F.count(F.lit(1)).alias("codes"), F.count_if(F.col("n") > 1).alias("drift"),
        F.count_if(blank_only).alias("blank_only"),
        (F.count_if(F.col("n") > 1) - F.count_if(blank_only)).alias("real"))


def check_dependency(detail: DataFrame, attrs: tuple[str, ...] = ("product_name", "category")) -> DataFrame:
    """(attribute, code) pairs where a code has more than one non-NULL value.

    Repeated values are removed before any list is built, so a code that most
    rows carry brings only its distinct values together.
    """
    vals = (detail.where(F.col("product_code").isNotNull())
            .select("product_code", F.explode(F.array(*[
                F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attrs])).alias("x"))
            .select("x.attribute", "product_code", "x.value")
            .where(F.col("value").isNotNull()).distinct())
    return (vals.groupBy("attribute", "product_code")
            .agg(F.count(F.lit(1)).alias("n_values"), F.collect_list("value").alias("values")).where(F.col("n_values") > 1)
            .withColumn("values", F.array_join(F.array_sort("values"), "|")))
