"""Ticket and departure-tax audit of conformed ticket extracts.

Cross-folder comparisons reduce the rows to one per (ticket, folder) first.
Folder pairs are then produced from each ticket's small array of folders
(bounded by the number of source folders, never by row counts), so no
self-join of rows and no pair explosion inside a hot ticket occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reckon.functions.parse import day_of, is_serial, number_in_text, pad13, ticket_key, ticket_kind
from reckon.functions.text import clean, is_blank, strip
from reckon.operators.frames import attach_totals, count_values, share
from reckon.operators.headers import file_flags
from reckon.operators.joins import lookup_join

# Upper bounds of the departure-tax rate bands (inclusive).
BAND_A_MAX = 140.0
BAND_B_MAX = 260.0
OUTLIER_ABOVE = 260.0
# Rough exchange rates (units per HKD) that explain tax collected in a foreign currency.
RATE_HINTS = [("JPY", 19.0), ("KRW", 170.0), ("IDR", 2050.0), ("VND", 3250.0), ("LBP", 11500.0),
              ("CNY", 1.15), ("USD", 0.13), ("EUR", 0.11), ("TWD", 4.1), ("MYR", 0.55),
              ("NPR", 16.0), ("INR", 11.0)]
RATE_HINT_TOLERANCE = 0.15
CONTEXT_COLUMNS = ["flight_yearmonth", "pax_category", "office_id", "inbound_region",
                   "flight_arr_station", "tkt_stk", "collect_ccy"]
SENSITIVE_COLUMNS = ["tkt_num", "tkt_set_num", "coupon_number"]
TICKET_COLUMNS = ["tkt_num", "flight_no", "flight_date", "tkt_set_num", "psr_currency", "orig_psr_curr",
                  "psr_amt", "orig_psr_amt", "coupon_number", "flight_yearmonth", "tkt_stk", "flight_carrier",
                  "flight_dep_station", "flight_arr_station", "collected_tax", "remit_amount", "collect_ccy",
                  "gap_days", "gap_days_alt", "office_id", "inbound_region", "pax_category"]


def band(amount: Column, empty: str | None = None) -> Column:
    """Rate band of a tax amount: A ≤ 140 < B ≤ 260 < C; NULL gives ``empty``."""
    b = F.when(amount <= BAND_A_MAX, "A").when(amount <= BAND_B_MAX, "B").when(amount.isNotNull(), "C")
    return b if empty is None else F.coalesce(b, F.lit(empty))


def fno() -> Column:
    return F.coalesce(strip("flight_no"), F.lit(""))


def day() -> Column:
    return day_of("flight_date", blank_as="")


# ----------------------------------------------------------- normalisers

def normalize_days(tickets: DataFrame) -> DataFrame:
    per = tickets.groupBy("flight_date").agg(F.count(F.lit(1)).alias("rows"))
    return per.select("flight_date", day_of("flight_date").alias("day"),
                      F.when(is_serial("flight_date"), "serial").otherwise("text").alias("kind"), "rows")


def normalize_ticket_ids(tickets: DataFrame) -> DataFrame:
    per = tickets.groupBy("tkt_num").agg(F.count(F.lit(1)).alias("rows"))
    k = ticket_key("tkt_num")
    return per.select("tkt_num", k.alias("ticket_key"), pad13(k).alias("display"),
                      ticket_kind("tkt_num").alias("kind"), "rows")


def conform(tickets: DataFrame, headers: DataFrame, aliases: DataFrame) -> DataFrame:
    """Typed ticket rows with match key, padded id, flight day and the coupon-column flag."""
    flags = file_flags(headers, aliases).select("source_file", "has_coupon")
    j = lookup_join(tickets, flags, "source_file", "left")
    k = ticket_key("tkt_num")
    return j.select("source_file", "row_no", "folder", k.alias("ticket_key"), pad13(k).alias("ticket_13"),
                    ticket_key("tkt_set_num").alias("set_key"), "coupon_number", "flight_no",
                    day_of("flight_date").alias("flight_day"),
                    F.coalesce("has_coupon", F.lit(False)).alias("has_coupon_col"),
                    "collected_tax", "remit_amount", "collect_ccy")


def assign_tax_bands(tickets: DataFrame) -> DataFrame:
    return tickets.select("source_file", "row_no", "collected_tax", band(F.col("collected_tax")).alias("band"))


# -------------------------------------------------------------- tax checks

def band_profile(tickets: DataFrame) -> DataFrame:
    """Per file, amount column and band: rows, share of file rows, total and range."""
    long = tickets.select("source_file", F.explode(F.array(
        F.struct(F.lit("collected_tax").alias("amount"), F.col("collected_tax").alias("v")),
        F.struct(F.lit("remit_amount").alias("amount"), F.col("remit_amount").alias("v")))).alias("x"))
    long = long.select("source_file", "x.amount", "x.v", band(F.col("x.v"), "(empty)").alias("band"))
    g = long.groupBy("source_file", "amount", "band").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("v").alias("total"), F.min("v").alias("min"), F.max("v").alias("max"))
    file_rows = F.sum("rows").over(Window.partitionBy("source_file", "amount"))
    return g.select("source_file", "amount", "band", "rows", share(F.col("rows"), file_rows).alias("share"),
                    "total", "min", "max")


def payment_discrepancy(tickets: DataFrame, tol: float = 0.005) -> DataFrame:
    c, r = F.col("collected_tax"), F.col("remit_amount")
    both = c.isNotNull() & r.isNotNull()
    differ = both & (F.abs(c - r) > tol)
    g = tickets.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(both).alias("both"), F.count_if(differ).alias("differ"),
        F.coalesce(F.sum(F.when(differ, c - r)), F.lit(0.0)).alias("signed_sum"))
    return g.select("source_file", "rows", "both", "differ", share("differ", "rows").alias("share"), "signed_sum")


def _ratios(tickets: DataFrame) -> DataFrame:
    r = F.col("remit_amount")
    return tickets.where((F.col("collected_tax") > OUTLIER_ABOVE) & r.isNotNull() & (r != 0)).select(
        (F.col("collected_tax") / r).alias("ratio"), r.alias("due"))


def _upper_median(values: DataFrame, column: str, out: str) -> DataFrame:
    """One row: the element at index n // 2 of the ascending values, NULL if there are none.

    Values are counted in narrow bands of a logarithmic scale; only the band
    that holds the median is put in order.
    """
    v = F.col(column)
    counted = values.groupBy(column).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "band", F.floor(F.signum(v) * F.log1p(F.abs(v)) * 1000))
    bands = counted.groupBy("band").agg(F.sum("n").alias("n"))
    upto = F.sum("n").over(Window.orderBy("band"))
    middle = F.floor(F.sum("n").over(Window.partitionBy()) / 2)
    hit = bands.select("band", (upto - F.col("n")).alias("before"), upto.alias("upto"), middle.alias("middle")).where(
        (F.col("before") <= F.col("middle")) & (F.col("middle") < F.col("upto"))).drop("upto")
    inside = counted.join(F.broadcast(hit), "band").withColumn(
        "upto", F.col("before") + F.sum("n").over(Window.orderBy(column)))
    return inside.where(F.col("upto") > F.col("middle")).agg(F.min(column).alias(out))


def outlier_ratios(tickets: DataFrame, k: int = 8) -> DataFrame:
    """Outliers above 260 and the commonest rounded ratios collected ÷ due."""
    summary = tickets.agg(F.count_if(F.col("collected_tax") > OUTLIER_ABOVE).alias("outliers"),
                          F.count(F.lit(1)).alias("_all"))
    ratios = _ratios(tickets).withColumn(
        "rounded", F.when(F.col("ratio") < 100, F.bround("ratio", 1)).otherwise(F.bround("ratio", -1)))
    stats = ratios.agg(F.min("ratio").alias("min_ratio"), F.max("ratio").alias("max_ratio"),
                       F.count_distinct("rounded").alias("distinct_rounded"))
    top = (ratios.groupBy("rounded").agg(F.count(F.lit(1)).alias("rows"))
           .withColumn("rank", F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("rounded"))))
           .where(F.col("rank") <= k))
    one = attach_totals(attach_totals(summary, stats), _upper_median(ratios, "ratio", "median_ratio"))
    return attach_totals(top, one).select(
        F.col("rounded").alias("rounded_ratio"), "rows", F.col("rank").cast("int"), "outliers",
        share("outliers", "_all").alias("share"), "min_ratio", "median_ratio", "max_ratio", "distinct_rounded")


def common_due_amounts(tickets: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` commonest due amounts among outliers."""
    return (tickets.where(F.col("collected_tax") > OUTLIER_ABOVE).groupBy("remit_amount")
            .agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"), F.asc_nulls_last("remit_amount"))
            .limit(k))


def rate_hint_matches(tickets: DataFrame, hints: list[tuple[str, float]] = RATE_HINTS,
                      tol: float = RATE_HINT_TOLERANCE) -> DataFrame:
    """Per currency hint, outlier ratios within ``tol`` relative distance of its rate."""
    ratios = _ratios(tickets)
    counts = ratios.agg(*[F.count_if(F.abs(F.col("ratio") - rate) / rate < tol).alias(f"h{i}")
                          for i, (_, rate) in enumerate(hints)])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(cur).alias("currency"), F.lit(rate).alias("rate"), F.col(f"h{i}").alias("matches"))
        for i, (cur, rate) in enumerate(hints)])).alias("x")).select("x.*")


def outlier_context(tickets: DataFrame, k: int = 5, concentrated: float = 0.8) -> DataFrame:
    """Per context column of outliers: distinct values, top values and concentration."""
    out = tickets.where(F.col("collected_tax") > OUTLIER_ABOVE)
    long = out.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c), F.lit("(blank)")).alias("value"))
        for c in CONTEXT_COLUMNS])).alias("x")).select("x.*")
    per = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    stats = per.groupBy("column").agg(F.sum("n").alias("outliers"), F.count(F.lit(1)).alias("distinct"),
                                      F.max("n").alias("top_n"))
    tops = (per.withColumn("r", F.row_number().over(Window.partitionBy("column").orderBy(F.desc("n"), F.asc("value"))))
            .where(F.col("r") <= k)
            .groupBy("column").agg(F.array_sort(F.collect_list(F.struct("r", "value", "n"))).alias("top")))
    g = stats.join(tops, "column")
    top_values = F.array_join(F.transform("top", lambda s: F.concat(s["value"], F.lit(":"), s["n"].cast("string"))), "|")
    ts = share("top_n", "outliers")
    return g.select("column", "outliers", "distinct", top_values.alias("top_values"), ts.alias("top_share"),
                    (ts > concentrated).alias("concentrated"))


# ------------------------------------------------------------- id formats

def id_format_profile(tickets: DataFrame) -> DataFrame:
    t = strip("tkt_num")
    digits = t.rlike(r"\A[0-9]+\z")
    offw = digits & (F.char_length(t) != 13)
    base = tickets.select("folder", "tkt_stk", t.alias("t"), offw.alias("offw"))
    g = base.groupBy("folder").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("t").isNull() | (F.col("t") == "")).alias("blank"),
        F.count_if(F.col("t").rlike(r"\A[0-9]{13}\z")).alias("digits13"),
        F.count_if(F.col("t").contains(".")).alias("with_decimal"),
        F.count_if(F.col("t").rlike(r"[^0-9.]")).alias("non_digit"),
        F.count_if("offw").alias("offwidth_rows"),
        F.count_distinct(F.when(F.col("offw"), F.col("t"))).alias("offwidth_distinct"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("offw"), F.col("tkt_stk")))), "|").alias("offwidth_stocks"))
    lens = (base.where(F.col("t").isNotNull() & (F.col("t") != ""))
            .groupBy("folder", F.char_length("t").alias("len")).agg(F.count(F.lit(1)).alias("n"))
            .groupBy("folder").agg(F.array_sort(F.collect_list(F.struct("len", "n"))).alias("l")))
    lengths = F.array_join(F.transform("l", lambda s: F.concat(s["len"].cast("string"), F.lit(":"),
                                                                s["n"].cast("string"))), "|")
    return g.join(lens, "folder", "left").select(
        *g.columns, F.coalesce(lengths, F.lit("")).alias("lengths"))


def check_digit_rates(tickets: DataFrame) -> DataFrame:
    """Pass rates of five check-digit rules on 13-digit and on zero-padded ids; without such ids, counts are 0."""
    t = strip("tkt_num")
    pop = (F.when(t.rlike(r"\A[0-9]{13}\z"), F.lit("width13"))
           .when(t.rlike(r"\A[0-9]{1,12}\z"), F.lit("padded")))
    ids = tickets.select(pop.alias("population"), F.lpad(t, 13, "0").alias("d")).where(F.col("population").isNotNull())

    def num(a: int, b: int) -> Column:
        return F.substring("d", a, b - a + 1).cast("bigint")

    d13 = num(13, 13)
    rules = {"r1": F.pmod(num(1, 12), F.lit(7)) == d13, "r2": F.pmod(num(4, 12), F.lit(7)) == d13,
             "r3": F.pmod(num(4, 13), F.lit(7)) == 0, "r4": F.pmod(num(1, 13), F.lit(7)) == 0,
             "r5": F.pmod(num(1, 12), F.lit(11)) == d13}
    found = ids.groupBy("population").agg(F.count(F.lit(1)).alias("checked"),
                                          *[F.count_if(c).alias(r) for r, c in rules.items()])
    both = tickets.sparkSession.createDataFrame([("width13",), ("padded",)], "population string")
    g = both.join(found, "population", "left").fillna(0, ["checked", *rules])
    long = g.select("population", "checked", F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).alias("passed")) for r in rules])).alias("x"))
    long = long.select("population", "x.rule", "checked", "x.passed",
                       share("x.passed", "checked").alias("rate"))
    best = long.where(F.col("population") == "width13").agg(F.max("rate").alias("best"))
    verdict = (F.when(F.col("best") > 0.95, "holds").when(F.col("best") < 0.5, "fails").otherwise("unclear"))
    return attach_totals(long, best).select("population", "rule", "checked", "passed", "rate",
                                            verdict.alias("verdict"))


def padding_evidence(tickets: DataFrame) -> DataFrame:
    t = strip("tkt_num")
    off = tickets.where(t.rlike(r"\A[0-9]+\z") & (F.char_length(t) != 13))
    padded = F.when(F.char_length(t) < 13, F.lpad(t, 13, "0")).otherwise(t)
    stock = F.coalesce(clean("tkt_stk"), F.lit("(blank)"))
    g = off.groupBy(F.substring(t, 1, 3).alias("prefix_before"), F.substring(padded, 1, 3).alias("prefix_after"),
                    stock.alias("stock")).agg(F.count(F.lit(1)).alias("rows"))
    return g.withColumn("matches_stock", F.col("prefix_after") == F.col("stock"))


def carrier_mix(tickets: DataFrame) -> DataFrame:
    """Carrier shares of off-width digit ids against all rows."""
    t = strip("tkt_num")
    off = t.rlike(r"\A[0-9]+\z") & (F.char_length(t) != 13)
    c = F.coalesce(clean("flight_carrier"), F.lit("(blank)"))
    g = tickets.groupBy(c.alias("carrier")).agg(F.count(F.lit(1)).alias("rows"), F.count_if(off).alias("offwidth_rows"))
    tot = tickets.agg(F.count(F.lit(1)).alias("_all"), F.count_if(off).alias("_off"))
    return attach_totals(g, tot).select("carrier", "rows", "offwidth_rows", share("rows", "_all").alias("share_all"),
                                        share("offwidth_rows", "_off").alias("share_offwidth"))


# ------------------------------------------------------------ structure

def split_population(tickets: DataFrame, headers: DataFrame, aliases: DataFrame) -> DataFrame:
    flags = file_flags(headers, aliases).select("source_file", "has_coupon")
    t = lookup_join(tickets.select("folder", "source_file", "tkt_num"), flags, "source_file", "left").select(
        "folder", "source_file", F.coalesce("has_coupon", F.lit(False)).alias("w"), ticket_key("tkt_num").alias("k"))
    files = t.groupBy("folder").agg(
        F.count_distinct(F.when(F.col("w"), F.col("source_file"))).alias("files_with"),
        F.count_distinct(F.when(~F.col("w"), F.col("source_file"))).alias("files_without"),
        F.count_if("w").alias("rows_with"), F.count_if(~F.col("w")).alias("rows_without"))
    per_key = (t.where(F.col("k").isNotNull()).groupBy("folder", "k")
               .agg(F.bool_or("w").alias("a"), F.bool_or(~F.col("w")).alias("b")))
    both = per_key.groupBy("folder").agg(F.count_if(F.col("a") & F.col("b")).alias("tickets_both"))
    return files.join(both, "folder", "left").select(
        "folder", "files_with", "files_without", "rows_with", "rows_without",
        F.coalesce("tickets_both", F.lit(0)).cast("bigint").alias("tickets_both"))


def key_ambiguity(tickets: DataFrame, headers: DataFrame, aliases: DataFrame) -> DataFrame:
    flags = file_flags(headers, aliases).select("source_file", "has_coupon")
    t = lookup_join(tickets, flags, "source_file", "left")
    k = ticket_key("tkt_num")
    none = F.lit(None).cast("string")
    fl = t.where(~F.coalesce("has_coupon", F.lit(False)) & k.isNotNull() & ~is_blank("flight_no")).select(
        F.lit("ticket_flight").alias("preset"),
        F.struct(k.alias("a"), strip("flight_no").alias("b")).alias("key"),
        F.struct(none.alias("f"), strip("flight_date").alias("d")).alias("witness"))
    sk = ticket_key("tkt_set_num")
    st = t.where(k.isNotNull() & sk.isNotNull()).select(
        F.lit("ticket_set").alias("preset"), F.struct(sk.alias("a"), none.alias("b")).alias("key"),
        F.struct(strip("flight_no").alias("f"), strip("flight_date").alias("d")).alias("witness"))
    per = fl.unionByName(st).groupBy("preset", "key").agg(F.count_distinct("witness").alias("n"))
    g = per.groupBy("preset").agg(F.count(F.lit(1)).alias("keys"), F.count_if(F.col("n") > 1).alias("ambiguous"))
    presets = tickets.sparkSession.createDataFrame([("ticket_flight",), ("ticket_set",)], "preset string")
    full = presets.join(g, "preset", "left")
    keys, amb = F.coalesce("keys", F.lit(0)).cast("bigint"), F.coalesce("ambiguous", F.lit(0)).cast("bigint")
    return full.select("preset", keys.alias("keys"), amb.alias("ambiguous"), share(amb, keys).alias("share"))


GROUP_CLASSES = ["same_flight_day", "same_day", "different_days"]


def classify_groups(tickets: DataFrame) -> DataFrame:
    """Multi-row ticket sets per folder: same flight and day, same day only, or different days.

    Rows are first counted per (set, flight, day) with a hash aggregate, so a
    set with many rows is reduced map-side to its few distinct flights.
    """
    sk = ticket_key("tkt_set_num")
    per_flight = (tickets.select("folder", sk.alias("sk"), fno().alias("f"), day().alias("d"))
                  .where(F.col("sk").isNotNull()).groupBy("folder", "sk", "f", "d").agg(F.count(F.lit(1)).alias("c")))
    sets = per_flight.groupBy("folder", "sk").agg(
        F.sum("c").alias("n"), F.count(F.lit(1)).alias("flights"), F.count_distinct("d").alias("days"))
    cls = (F.when(F.col("flights") == 1, "same_flight_day").when(F.col("days") == 1, "same_day")
           .otherwise("different_days"))
    counts = sets.where(F.col("n") > 1).groupBy("folder", cls.alias("class")).agg(F.count(F.lit(1)).alias("sets"))
    folders = tickets.select("folder").distinct().select(
        "folder", F.explode(F.array(*[F.lit(c) for c in GROUP_CLASSES])).alias("class"))
    j = folders.join(counts, ["folder", "class"], "left").withColumn("sets", F.coalesce("sets", F.lit(0)).cast("bigint"))
    tot = F.sum("sets").over(Window.partitionBy("folder"))
    return j.select("folder", "class", "sets", share(F.col("sets"), tot).alias("share"))


def gap_histogram(tickets: DataFrame, headers: DataFrame, aliases: DataFrame) -> DataFrame:
    flags = file_flags(headers, aliases).select("source_file", "has_gap", "has_gap_alt")
    t = lookup_join(tickets, flags, "source_file", "left")
    g = (F.when(F.coalesce("has_gap", F.lit(False)), F.col("gap_days"))
         .when(F.coalesce("has_gap_alt", F.lit(False)), F.col("gap_days_alt")))
    kept = t.select("folder", g.alias("g")).where((F.col("g") > -1) & (F.col("g") < 40))
    per = kept.groupBy("folder", F.col("g").cast("int").alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    return per.select("folder", "day", "rows",
                      share(F.col("rows"), F.sum("rows").over(Window.partitionBy("folder"))).alias("share"))


# ------------------------------------------------------------ overlaps

def folder_pairs(folders: Column) -> Column:
    """All (a, b) with a < b from a small array of distinct folders."""
    return F.flatten(F.transform(folders, lambda a: F.transform(
        F.filter(folders, lambda b: b > a), lambda b: F.struct(a.alias("folder_a"), b.alias("folder_b")))))


def _keyed(tickets: DataFrame) -> DataFrame:
    k = ticket_key("tkt_num")
    return tickets.where(k.isNotNull()).withColumn("k", k)


def _pairs_by(df: DataFrame, by: list[str]) -> DataFrame:
    """Distinct (k, folder_a, folder_b) with both folders sharing a value of ``by``."""
    g = df.groupBy(*by).agg(F.array_sort(F.collect_set("folder")).alias("fs"))
    return (g.select("k", F.explode(folder_pairs(F.col("fs"))).alias("p"))
            .select("k", "p.folder_a", "p.folder_b").distinct())


def _all_folder_pairs(tickets: DataFrame) -> DataFrame:
    fs = tickets.agg(F.array_sort(F.collect_set("folder")).alias("fs"))
    return fs.select(F.explode(folder_pairs(F.col("fs"))).alias("p")).select("p.*")


def source_overlap(tickets: DataFrame) -> DataFrame:
    kt = _keyed(tickets).select("k", "folder").distinct()
    per_folder = kt.groupBy("folder").agg(F.count(F.lit(1)).alias("n"))
    shared = _pairs_by(kt, ["k"]).groupBy("folder_a", "folder_b").agg(F.count(F.lit(1)).alias("shared"))
    pairs = _all_folder_pairs(tickets)
    a = per_folder.select(F.col("folder").alias("folder_a"), F.col("n").alias("tickets_a"))
    b = per_folder.select(F.col("folder").alias("folder_b"), F.col("n").alias("tickets_b"))
    return (pairs.join(a, "folder_a", "left").join(b, "folder_b", "left").join(shared, ["folder_a", "folder_b"], "left")
            .select("folder_a", "folder_b", F.coalesce("tickets_a", F.lit(0)).alias("tickets_a"),
                    F.coalesce("tickets_b", F.lit(0)).alias("tickets_b"),
                    F.coalesce("shared", F.lit(0)).cast("bigint").alias("shared")))


def classify_overlap(tickets: DataFrame) -> DataFrame:
    kt = _keyed(tickets).select("k", "folder", fno().alias("fno"), day().alias("day")).distinct()
    shared = _pairs_by(kt, ["k"])
    exact = _pairs_by(kt, ["k", "fno", "day"]).withColumn("e", F.lit(True))
    same_day = _pairs_by(kt, ["k", "day"]).withColumn("s", F.lit(True))
    j = (shared.join(exact, ["k", "folder_a", "folder_b"], "left")
         .join(same_day, ["k", "folder_a", "folder_b"], "left"))
    e = F.coalesce("e", F.lit(False))
    s = F.coalesce("s", F.lit(False)) & ~e
    g = j.groupBy("folder_a", "folder_b").agg(
        F.count(F.lit(1)).alias("shared"), F.count_if(e).alias("exact"), F.count_if(s).alias("same_day"),
        F.count_if(~e & ~s).alias("different"))
    counts = ["shared", "exact", "same_day", "different"]
    full = _all_folder_pairs(tickets).join(g, ["folder_a", "folder_b"], "left")
    return full.select("folder_a", "folder_b", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
                       share("exact", "shared").alias("exact_share"))


def route_overlap(tickets: DataFrame) -> DataFrame:
    kt = _keyed(tickets).select("k", "folder", fno().alias("fno"), day().alias("day"),
                                strip("flight_dep_station").alias("dep"), strip("flight_arr_station").alias("arr"))
    shared = _pairs_by(kt.select("k", "folder").distinct(), ["k"])
    flights = _pairs_by(kt.select("k", "folder", "fno", "day").distinct(), ["k", "fno", "day"]).withColumn(
        "f", F.lit(True))
    routes_rows = kt.where(~is_blank("dep") & ~is_blank("arr")).select("k", "folder", "day", "dep", "arr").distinct()
    routes = _pairs_by(routes_rows, ["k", "day", "dep", "arr"]).withColumn("r", F.lit(True))
    j = shared.join(flights, ["k", "folder_a", "folder_b"], "left").join(routes, ["k", "folder_a", "folder_b"], "left")
    r = F.coalesce("r", F.lit(False))
    f = F.coalesce("f", F.lit(False))
    g = j.groupBy("folder_a", "folder_b").agg(
        F.count(F.lit(1)).alias("shared"), F.count_if(r).alias("route_match"), F.count_if(r & ~f).alias("route_only"))
    counts = ["shared", "route_match", "route_only"]
    full = _all_folder_pairs(tickets).join(g, ["folder_a", "folder_b"], "left")
    return full.select("folder_a", "folder_b", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


def format_match_loss(tickets: DataFrame) -> DataFrame:
    """Tickets that every two folders share, and those that they never write at the same width."""
    t = strip("tkt_num")
    d = tickets.where(t.rlike(r"\A[0-9]+\z")).select(
        "folder", F.regexp_replace(t, r"\A0+", "").alias("k0"), (F.char_length(t) == 13).alias("is13"))
    d = d.withColumn("k", F.when(F.col("k0") == "", F.lit("0")).otherwise(F.col("k0")))
    per = d.groupBy("folder", "k").agg(F.bool_or("is13").alias("c13"), F.bool_or(~F.col("is13")).alias("co"))
    mixed = per.groupBy("folder").agg(F.count_if(F.col("c13") & F.col("co")).alias("mixed"))
    arr = per.groupBy("k").agg(F.array_sort(F.collect_list(F.struct("folder", "c13", "co"))).alias("fs"))
    pairs = arr.select(F.explode(F.flatten(F.transform("fs", lambda a: F.transform(
        F.filter("fs", lambda b: b["folder"] > a["folder"]),
        lambda b: F.struct(a["folder"].alias("folder_a"), b["folder"].alias("folder_b"),
                           ((a["c13"] & b["c13"]) | (a["co"] & b["co"])).alias("same"))))))
        .alias("p")).select("p.*")
    g = pairs.groupBy("folder_a", "folder_b").agg(F.count(F.lit(1)).alias("shared"),
                                                 F.count_if("same").alias("same_class"))
    all_pairs = _all_folder_pairs(tickets)
    ma = mixed.select(F.col("folder").alias("folder_a"), F.col("mixed").alias("mixed_a"))
    mb = mixed.select(F.col("folder").alias("folder_b"), F.col("mixed").alias("mixed_b"))
    j = all_pairs.join(g, ["folder_a", "folder_b"], "left").join(ma, "folder_a", "left").join(mb, "folder_b", "left")
    sh = F.coalesce("shared", F.lit(0)).cast("bigint")
    sc = F.coalesce("same_class", F.lit(0)).cast("bigint")
    return j.select("folder_a", "folder_b", sh.alias("shared"), sc.alias("same_class"), (sh - sc).alias("lost"),
                    F.coalesce("mixed_a", F.lit(0)).cast("bigint").alias("mixed_a"),
                    F.coalesce("mixed_b", F.lit(0)).cast("bigint").alias("mixed_b"))


# ------------------------------------------------------------ coverage

VALID_MONTH_RE = r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"


def month_coverage(tickets: DataFrame, headers: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per overall, folder and file scope: month span, missing months, malformed and blank values."""
    flags = file_flags(headers, aliases).select("source_file", "has_yearmonth")
    ym = strip("flight_yearmonth")
    valid = ym.rlike(VALID_MONTH_RE)
    rows = tickets.select("folder", "source_file", F.when(valid, ym).alias("m"),
                          (~is_blank("flight_yearmonth") & ~F.coalesce(valid, F.lit(False))).alias("bad"),
                          is_blank("flight_yearmonth").alias("blank"))
    scopes = F.array(F.struct(F.lit("overall").alias("level"), F.lit("all").alias("scope")),
                     F.struct(F.lit("folder").alias("level"), F.col("folder").alias("scope")),
                     F.struct(F.lit("file").alias("level"), F.col("source_file").alias("scope")))
    per = rows.groupBy("folder", "source_file", "m").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("bad").alias("nbad"), F.count_if("blank").alias("nblank"))
    scoped = per.select("*", F.explode(scopes).alias("s")).select("s.level", "s.scope", "m", "n", "nbad", "nblank")
    g = scoped.groupBy("level", "scope").agg(
        F.sum("n").alias("rows"), F.min("m").alias("first_month"), F.max("m").alias("last_month"),
        F.collect_set("m").alias("ms"), F.sum("nbad").alias("malformed"), F.sum("nblank").alias("blank"))
    span = F.transform(F.sequence(F.to_date(F.concat("first_month", F.lit("-01"))),
                                  F.to_date(F.concat("last_month", F.lit("-01"))), F.expr("INTERVAL 1 MONTH")),
                       lambda d: F.date_format(d, "yyyy-MM"))
    missing = F.coalesce(F.array_except(span, F.col("ms")), F.array().cast("array<string>"))
    g = g.select("level", "scope", "rows", "first_month", "last_month", F.size("ms").cast("bigint").alias("months"),
                 F.size(missing).cast("bigint").alias("missing"), F.array_join(missing, "|").alias("missing_list"),
                 "malformed", "blank")
    files = (tickets.select("folder", "source_file").distinct()
             .join(flags, "source_file", "left")
             .select("folder", "source_file", (~F.coalesce("has_yearmonth", F.lit(False))).alias("without")))
    fscoped = files.select("without", F.explode(scopes).alias("s")).select("s.level", "s.scope", "without")
    fw = fscoped.groupBy("level", "scope").agg(F.count_if("without").alias("files_without"))
    return g.join(fw, ["level", "scope"], "left").select(
        *g.columns, F.coalesce("files_without", F.lit(0)).cast("bigint").alias("files_without"))


def amount_fill(tickets: DataFrame, headers: DataFrame, aliases: DataFrame) -> DataFrame:
    flags = file_flags(headers, aliases)
    cols = [("psr_amt", "has_psr_amt"), ("orig_psr_amt", "has_orig_psr_amt"), ("collected_tax", "has_collected_tax")]
    per = tickets.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.col(c)).alias(f"{c}__f") for c, _ in cols],
        *[F.count_if(F.col(c) != 0).alias(f"{c}__nz") for c, _ in cols])
    j = lookup_join(per, flags, "source_file", "left")
    long = j.select("source_file", "rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.coalesce(F.col(h), F.lit(False)).alias("present"),
                 F.col(f"{c}__f").alias("filled"), F.col(f"{c}__nz").alias("nonzero")) for c, h in cols])).alias("x"))
    long = long.select("source_file", "rows", "x.*")
    status = F.when(~F.col("present"), "absent").when(F.col("filled") == 0, "empty").otherwise("filled")
    return long.select("source_file", "column", status.alias("status"), "rows", "filled", "nonzero",
                       share("filled", "rows").alias("filled_share"), share("nonzero", "filled").alias("nonzero_share"))


def profile_columns(tickets: DataFrame, k: int = 6) -> DataFrame:
    """Per file and column: fill, numeric range and commonest text values; sensitive columns give counts only.

    Number columns are summed up directly.  Text is first counted per distinct
    (file, column, value), so it is parsed once per distinct value.
    """
    types = dict(tickets.dtypes)
    texts = [c for c in TICKET_COLUMNS if types[c] == "string"]
    numbers = [c for c in TICKET_COLUMNS if types[c] != "string"]
    stats = ["filled", "min", "max", "mean"]
    direct = (tickets.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"), *[
        f(F.col(c).cast("double")).alias(f"{c}__{s}")
        for c in numbers for s, f in zip(stats, (F.count, F.min, F.max, F.avg), strict=True)])
        .select("source_file", "rows", F.inline(F.array(*[
            F.struct(F.lit(c).alias("column"), *[F.col(f"{c}__{s}").alias(s) for s in stats]) for c in numbers])))
        .select("source_file", "column", "rows", "filled", F.col("filled").alias("numeric"), "min", "max", "mean",
                F.lit(0).cast("bigint").alias("distinct_text")))
    filled = ~is_blank("v")
    vals = count_values(tickets, "source_file", texts).withColumnRenamed("value", "v").select(
        "source_file", "column", "v", "n", filled.alias("filled"), F.when(filled, number_in_text("v")).alias("num"))
    vals = vals.withColumn("txt", F.when(F.col("filled") & F.col("num").isNull(), F.col("v")))
    g = vals.groupBy("source_file", "column").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("filled"), F.col("n"))), F.lit(0)).alias("filled"),
        F.coalesce(F.sum(F.when(F.col("num").isNotNull(), F.col("n"))), F.lit(0)).alias("numeric"),
        F.min("num").alias("min"), F.max("num").alias("max"),
        (F.sum(F.col("num") * F.col("n")) / F.sum(F.when(F.col("num").isNotNull(), F.col("n")))).alias("mean"),
        F.count("txt").alias("distinct_text")).unionByName(direct)
    # Rank with non-text values last and filter after the window: a filter on
    # the text alone would be pushed below the shared aggregate and re-parse
    # every cell in a second pass.
    tops = (vals.withColumn("r", F.row_number().over(Window.partitionBy("source_file", "column")
                                                     .orderBy(F.col("txt").isNull(), F.desc("n"), F.asc("txt"))))
            .where((F.col("r") <= k) & F.col("txt").isNotNull())
            .groupBy("source_file", "column")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("r", "txt"))), lambda s: s["txt"]), "|")
                 .alias("top_values")))
    j = g.join(tops, ["source_file", "column"], "left")
    sens = F.col("column").isin(SENSITIVE_COLUMNS)
    j = j.withColumn("top_values", F.coalesce("top_values", F.lit("")))
    return j.select("source_file", "column", "rows", "filled", share("filled", "rows").alias("filled_share"),
                    "numeric", *[F.when(~sens, F.col(c)).alias(c) for c in ("min", "max", "mean", "top_values")],
                    "distinct_text")


def reconcile_row_counts(tickets: DataFrame, summary: DataFrame) -> DataFrame:
    """Rows per ticket file against the detector's reported counts."""
    src = tickets.groupBy("source_file").agg(F.count(F.lit(1)).alias("source_rows"))
    f = strip("source_file")
    rep = (summary.where(~is_blank("source_file") & ~F.lower(f).startswith("grand"))
           .groupBy(f.alias("source_file")).agg(
               F.sum(F.coalesce(F.col("total_ticket_number_count"), F.lit(0.0)).cast("bigint")).alias("reported")))
    j = src.join(rep, "source_file", "full")
    status = (F.when(F.col("source_rows").isNull(), "not_in_source").when(F.col("reported").isNull(), "not_read")
              .when(F.col("reported") == F.col("source_rows"), "match").otherwise("differs"))
    return j.select("source_file", "source_rows", "reported", (F.col("reported") - F.col("source_rows")).alias("diff"),
                    status.alias("status"), status.isin("differs", "not_in_source").alias("failure"))
