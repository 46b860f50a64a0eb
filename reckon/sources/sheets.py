"""Raw workbook rows to typed tables.

Input is the raw-row table ``(source_file, sheet, row_no, cells)`` that a
workbook reader produces.  Header rows are found and matched per sheet with
column expressions; the per-sheet header positions (one small row per sheet)
are then joined back to the data rows, and every typed column is one
``try_element_at`` plus the cell parsers of ``reckon.functions.parse``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reckon.functions.parse import amount, amount_status, month_of
from reckon.functions.text import clean, is_blank, remove_all_ws, strip
from reckon.operators.headers import excluded_reason

# Expected headers of a sales-detail sheet, in order, with our column names:
# business date, store name, store code, city, company, sales channel,
# product code, category, product name, system product name, spec,
# quantity, gross amount, net amount, discount amount.
DETAIL_HEADERS = [
    ("营业日期", "date_raw"), ("门店名称", "store_name"), ("门店编码", "store_code"), ("城市", "city"),
    ("公司", "company"), ("销售渠道", "channel"), ("商品编码", "product_code"), ("产品分类", "category"),
    ("商品名称", "product_name"), ("系统商品名称", "system_name"), ("规格", "spec"), ("商品数量", "qty"),
    ("应收金额", "gross"), ("实收金额", "net"), ("优惠金额", "discount"),
]
AMOUNT_COLUMNS = ["qty", "gross", "net", "discount"]
TEXT_COLUMNS = [c for _, c in DETAIL_HEADERS if c not in AMOUNT_COLUMNS]
# File name patterns: sales-detail workbooks ("销售明细_") and wide workbooks ("宽表_").
DETAIL_PREFIX = "销售明细_"
WIDE_PREFIX = "宽表_"
WORKBOOK_SUFFIX = ".xlsx"
HEADER_PROBE_ROWS = 10
MIN_HEADER_HITS = 5
# Key headers of a wide workbook: store code, channel, category, product code, product name.
WIDE_KEYS = ["门店编码", "销售渠道", "产品分类", "商品编码", "商品名称"]
# Block titles of a wide workbook mention the measure: quantity, gross, net.
WIDE_MEASURES = [("商品数量", "qty_sum"), ("应收金额", "gross_sum"), ("实收金额", "net_sum")]
# Product master sheets: code header, system-name header, and the word "date".
MASTER_CODE = "商品编码"
MASTER_SYSTEM_NAME = "系统商品名称"
DATE_WORD = "日期"
MASTER_MAX_COLUMNS = 6


def workbooks_named(raw: DataFrame, prefix: str) -> DataFrame:
    """Rows of readable files named ``<prefix>*.xlsx``."""
    f = F.col("source_file")
    return raw.where(f.startswith(prefix) & f.endswith(WORKBOOK_SUFFIX) & excluded_reason(f).isNull())


def cells_long(raw: DataFrame) -> DataFrame:
    """One row per cell: (source_file, sheet, row_no, position, cell), position 0-based."""
    return raw.select("source_file", "sheet", "row_no", F.posexplode("cells").alias("position", "cell"))


def header_match(cell: Column) -> Column:
    """Best expected header for a cell: struct(tier_no, tier, target) or NULL.

    Whitespace is removed; exact beats prefix beats contains, and within a
    tier the longer header wins (list order breaks ties).  Apply it to a
    column that already holds the whitespace-free text (see ``matched_cells``)
    so the text is computed once, not once per candidate.
    """
    t = cell
    ordered = sorted(enumerate(DETAIL_HEADERS), key=lambda x: -len(x[1][0]))
    expr = None
    for tier_no, (tier, test) in enumerate([("exact", lambda h: t == h), ("prefix", lambda h: t.startswith(h)),
                                            ("contains", lambda h: t.contains(h))]):
        for _, (h, _col) in ordered:
            v = F.struct(F.lit(tier_no).alias("tier_no"), F.lit(tier).alias("tier"), F.lit(h).alias("target"))
            cond = test(h)
            expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    return F.when(t != "", expr)


def matched_cells(raw: DataFrame, max_row: int | None = HEADER_PROBE_ROWS) -> DataFrame:
    """Cells of the probe rows with their matched header; a header goes to its leftmost cell only."""
    rows = raw if max_row is None else raw.where(F.col("row_no") <= max_row)
    c = cells_long(rows).withColumn("_t", remove_all_ws(F.col("cell")))
    c = c.withColumn("m", header_match(F.col("_t")))
    w = Window.partitionBy("source_file", "sheet", "row_no", "m.target")
    first = F.min("position").over(w)
    taken = F.col("m").isNotNull() & (F.col("position") == first)
    return c.select("source_file", "sheet", "row_no", "position", "cell",
                    F.when(taken, F.col("m.target")).alias("target"), F.when(taken, F.col("m.tier")).alias("tier"))


def _header_table(books: DataFrame) -> DataFrame:
    """Per sheet of the probe rows: header_row, hits, max_hits and each column's position, in one pass."""
    m = matched_cells(books)
    hits = m.groupBy("source_file", "sheet", "row_no").agg(
        F.count_distinct("target").cast("int").alias("hits"),
        *[F.min(F.when(F.col("target") == h, F.col("position"))).alias(f"pos_{c}") for h, c in DETAIL_HEADERS])
    best = hits.groupBy("source_file", "sheet").agg(
        F.min(F.when(F.col("hits") >= MIN_HEADER_HITS, F.struct("row_no", *[f"pos_{c}" for _, c in DETAIL_HEADERS],
                                                                   "hits"))).alias("h"),
        F.max("hits").alias("max_hits"))
    return best.select("source_file", "sheet", F.col("h.row_no").alias("header_row"),
                       F.coalesce(F.col("h.hits"), F.col("max_hits")).alias("hits"),
                       *[F.col(f"h.pos_{c}").alias(f"pos_{c}") for _, c in DETAIL_HEADERS])


def detect_headers(raw: DataFrame) -> DataFrame:
    """Header row of every sheet of the detail workbooks, or status 'none'."""
    books = workbooks_named(raw, DETAIL_PREFIX)
    table = _header_table(books)
    sheets = books.select("source_file", "sheet").distinct()
    j = sheets.join(table, ["source_file", "sheet"], "left")
    return j.select("source_file", "sheet", "header_row", F.coalesce("hits", F.lit(0)).cast("int").alias("hits"),
                    F.when(F.col("header_row").isNotNull(), "found").otherwise("none").alias("status"))


def _header_rows(raw: DataFrame) -> DataFrame:
    return (_header_table(workbooks_named(raw, DETAIL_PREFIX)).where(F.col("header_row").isNotNull())
            .select("source_file", "sheet", "header_row"))


def match_headers(raw: DataFrame) -> DataFrame:
    """Every cell of each found header row with its target and tier; unmapped cells have NULL."""
    books = workbooks_named(raw, DETAIL_PREFIX)
    m = matched_cells(books)
    hdr = _header_rows(books).withColumnRenamed("header_row", "row_no")
    return m.join(hdr, ["source_file", "sheet", "row_no"], "left_semi").select(
        "source_file", "sheet", F.col("position").cast("int"), F.col("cell").alias("header"), "target", "tier")


def header_positions(raw: DataFrame) -> DataFrame:
    """Per sheet with a header: header_row and the 0-based position of each detail column (NULL if absent)."""
    t = _header_table(workbooks_named(raw, DETAIL_PREFIX))
    return t.where(F.col("header_row").isNotNull()).drop("hits")


def _data_rows(raw: DataFrame) -> DataFrame:
    books = workbooks_named(raw, DETAIL_PREFIX)
    # One small row per sheet; adaptive execution broadcasts it.
    pos = header_positions(books)
    return books.join(pos, ["source_file", "sheet"]).where(F.col("row_no") > F.col("header_row"))


def _cell(c: str) -> Column:
    return F.when(F.col(f"pos_{c}").isNotNull(), F.try_element_at(F.col("cells"), F.col(f"pos_{c}") + 1))


def ingest_detail(raw: DataFrame) -> DataFrame:
    """Typed sales detail: one row per data row of every sheet with a header, blank rows included."""
    d = _data_rows(raw)
    text = {c: clean(_cell(c)) for c in TEXT_COLUMNS}
    return d.select("source_file", "sheet", "row_no", month_of(text["date_raw"]).alias("period"),
                    *[text[c].alias(c) for c in TEXT_COLUMNS], *[amount(_cell(c)).alias(c) for c in AMOUNT_COLUMNS])


def normalize_amounts(raw: DataFrame) -> DataFrame:
    """Each amount cell of the data rows with its parsed value and status ('blank', 'number', 'invalid')."""
    d = _data_rows(raw)
    long = d.select("source_file", "sheet", "row_no", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"pos_{c}").alias("p"), _cell(c).alias("raw"))
        for c in AMOUNT_COLUMNS])).alias("x")).where(F.col("x.p").isNotNull())
    return long.select("source_file", "sheet", "row_no", "x.column", "x.raw",
                       amount(F.col("x.raw")).alias("value"), amount_status(F.col("x.raw")).alias("status"))


def unmapped_headers(raw: DataFrame) -> DataFrame:
    """Per sheet: expected headers missing and non-blank header cells left unmapped."""
    m = match_headers(raw)
    expected = F.array(*[F.lit(h) for h, _ in DETAIL_HEADERS])
    g = m.groupBy("source_file", "sheet").agg(
        F.collect_set("target").alias("got"),
        F.collect_list(F.when(F.col("target").isNull() & ~is_blank("header"), F.col("header"))).alias("unmapped"))
    return g.select("source_file", "sheet", F.array_except(expected, F.col("got")).alias("missing"), "unmapped")


def skipped_sheets(raw: DataFrame, preview_rows: int = 3) -> DataFrame:
    """Sheets without a header row, with a preview of their first rows."""
    none = detect_headers(raw).where(F.col("status") == "none").select("source_file", "sheet")
    rows = workbooks_named(raw, DETAIL_PREFIX).where(F.col("row_no") <= preview_rows)
    prev = rows.join(none, ["source_file", "sheet"]).groupBy("source_file", "sheet").agg(
        F.array_sort(F.collect_list(F.struct("row_no", F.array_join("cells", " | ").alias("text")))).alias("p"))
    return none.join(prev, ["source_file", "sheet"], "left").select(
        "source_file", "sheet", F.transform("p", lambda s: s["text"]).alias("preview"))


# ----------------------------------------------------------------- wide

def infer_wide_layout(raw: DataFrame) -> DataFrame:
    """Measure and month of each column of the wide workbooks, with an ``ok`` verdict per sheet."""
    books = workbooks_named(raw, WIDE_PREFIX)
    probe = books.where(F.col("row_no") <= HEADER_PROBE_ROWS).select(
        "source_file", "sheet", "row_no", F.size(F.filter("cells", lambda c: ~is_blank(c))).alias("filled"))
    hdr = probe.groupBy("source_file", "sheet").agg(
        F.min(F.struct((-F.col("filled")).alias("neg"), F.col("row_no").alias("r"))).alias("best"))
    hdr = hdr.select("source_file", "sheet", F.col("best.r").alias("header_row"))
    cells = cells_long(books.join(hdr, ["source_file", "sheet"]).where(
        (F.col("row_no") == F.col("header_row")) | (F.col("row_no") == F.col("header_row") - 1)))
    cells = cells.join(hdr, ["source_file", "sheet"])
    is_hdr = F.col("row_no") == F.col("header_row")
    by_pos = cells.groupBy("source_file", "sheet", "header_row", "position").agg(
        F.max(F.when(is_hdr, F.col("cell"))).alias("header"),
        F.max(F.when(~is_hdr, clean("cell"))).alias("title"), F.bool_or(is_hdr).alias("in_header"))
    by_pos = by_pos.where("in_header").drop("in_header")  # titles may run past the last header cell
    w = Window.partitionBy("source_file", "sheet").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    block_title = F.last(F.when(F.col("position") >= 5, F.col("title")), ignorenulls=True).over(w)
    block_start = F.max(F.when((F.col("position") >= 5) & F.col("title").isNotNull(), F.col("position"))).over(w)
    measure = None
    for word, name in WIDE_MEASURES:
        cond = F.col("btitle").contains(word)
        measure = F.when(cond, F.lit(name)) if measure is None else measure.when(cond, F.lit(name))
    laid = by_pos.select("*", block_title.alias("btitle"), block_start.alias("block")).withColumn("measure", measure)
    cols = laid.where(F.col("position") >= 5).select("source_file", "sheet", "header_row", "position", "block",
                                                     "measure", strip("header").alias("period"))
    blocks = cols.groupBy("source_file", "sheet", "block").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "period"))), lambda s: s["period"]).alias("ps"))
    same = blocks.groupBy("source_file", "sheet").agg(
        (F.count_distinct("ps") == 1).alias("same_periods"), F.bool_and(F.col("block").isNotNull()).alias("all_blocks"))
    keys = laid.where(F.col("position") < 5).groupBy("source_file", "sheet").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", strip("header").alias("h")))),
                    lambda s: s["h"]).alias("keys"))
    ok = (F.coalesce("same_periods", F.lit(False)) & F.coalesce("all_blocks", F.lit(False))
          & F.coalesce(F.col("keys") == F.array(*[F.lit(k) for k in WIDE_KEYS]), F.lit(False)))
    verdict = same.join(keys, ["source_file", "sheet"], "full").select("source_file", "sheet", ok.alias("ok"))
    return cols.join(verdict, ["source_file", "sheet"], "left").select(
        "source_file", "sheet", F.col("position").cast("int"), "measure", "period", "header_row",
        F.coalesce("ok", F.lit(False)).alias("ok"))


# --------------------------------------------------------------- master

def extract_master(raw: DataFrame) -> DataFrame:
    """Per product code, the first non-empty system name found in product lookup sheets."""
    books = raw.where(excluded_reason(F.col("source_file")).isNull())
    trimmed = F.transform("cells", lambda c: strip(c))
    probe = books.where(F.col("row_no") <= HEADER_PROBE_ROWS).select(
        "source_file", "sheet", "row_no", trimmed.alias("t")).where(F.array_contains("t", MASTER_CODE))
    hdr = probe.groupBy("source_file", "sheet").agg(F.min_by("t", "row_no").alias("t"),
                                                    F.min("row_no").alias("header_row"))
    filled = F.size(F.filter("t", lambda c: c.isNotNull() & (c != "")))
    lookup = hdr.where((filled <= MASTER_MAX_COLUMNS) & (
        F.array_contains("t", MASTER_SYSTEM_NAME) | ~F.exists("t", lambda c: F.coalesce(c.contains(DATE_WORD), F.lit(False)))))
    lookup = lookup.select("source_file", "sheet", "header_row",
                           (F.array_position("t", MASTER_CODE) - 1).cast("int").alias("pc"),
                           (F.array_position("t", MASTER_SYSTEM_NAME) - 1).cast("int").alias("ps"))
    rows = books.join(lookup, ["source_file", "sheet"]).where(F.col("row_no") > F.col("header_row"))
    code = clean(F.try_element_at("cells", F.col("pc") + 1))
    name = F.when(F.col("ps") >= 0, clean(F.try_element_at("cells", F.col("ps") + 1)))
    named = rows.select(code.alias("code"), name.alias("system_name"), "source_file", "sheet", "row_no").where(
        F.col("code").isNotNull() & F.col("system_name").isNotNull())
    first = named.groupBy("code").agg(F.min(F.struct("source_file", "sheet", "row_no", "system_name")).alias("f"))
    return first.select("code", "f.system_name", "f.source_file", "f.sheet", "f.row_no")


# ----------------------------------------------------------- row layout

def blank_row_layout(raw: DataFrame) -> DataFrame:
    """Per sheet: rows, data rows, blank rows inside the data and after the last data row."""
    blank = ~F.exists("cells", lambda c: ~is_blank(c))
    r = raw.select("source_file", "sheet", "row_no", blank.alias("blank"))
    g = r.groupBy("source_file", "sheet").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("blank")).alias("data_rows"),
        F.max(F.when(~F.col("blank"), F.col("row_no"))).alias("last"))
    b = r.where("blank").join(g.select("source_file", "sheet", "last"), ["source_file", "sheet"])
    inner = b.groupBy("source_file", "sheet").agg(
        F.count_if(F.col("last").isNotNull() & (F.col("row_no") < F.col("last"))).alias("interior_blank"),
        F.count_if(F.col("last").isNull() | (F.col("row_no") > F.col("last"))).alias("trailing_blank"))
    return g.join(inner, ["source_file", "sheet"], "left").select(
        "source_file", "sheet", "rows", "data_rows", F.coalesce("interior_blank", F.lit(0)).alias("interior_blank"),
        F.coalesce("trailing_blank", F.lit(0)).alias("trailing_blank"))


def source_catalog(sheet_rows: DataFrame, ticket_headers: DataFrame) -> DataFrame:
    """Input files of both batches with their line counts and whether they must not be read."""
    a = sheet_rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines")).withColumn("origin", F.lit("sheet_rows"))
    b = ticket_headers.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines")).withColumn(
        "origin", F.lit("ticket_headers"))
    u = a.unionByName(b)
    reason = excluded_reason(F.col("source_file"))
    return u.select("origin", "source_file", "lines", reason.isNotNull().alias("excluded"), reason.alias("reason"))


def _wide_columns(layout: DataFrame) -> DataFrame:
    """``layout`` with each column's ``name``: measure and month, and ``#2``, ``#3`` … where a sheet repeats one."""
    base = F.concat("measure", F.lit("_"), F.replace(F.coalesce("period", F.lit("")), F.lit("-"), F.lit("_")))
    nth = F.row_number().over(Window.partitionBy("source_file", "sheet", "base").orderBy("position"))
    return (layout.withColumn("base", base).withColumn("nth", nth)
            .withColumn("name", F.when(F.col("nth") == 1, F.col("base")).otherwise(F.concat_ws("#", "base", "nth"))))


def ingest_wide(raw: DataFrame) -> DataFrame:
    """Typed wide table from wide workbooks: 5 text keys, then one double per (measure, month).

    A sheet whose layout is not recognised stops the job with an error that
    names it.  Only the list of distinct columns comes to the driver, since it
    is the schema of the result; where each sheet has them is joined to its
    rows.  Rows with all five keys blank are dropped, short rows give NULL, and
    a (measure, month) repeated within a sheet is suffixed ``#2``, ``#3`` ….
    """
    layout = _wide_columns(infer_wide_layout(raw))
    unknown = layout.where(~F.col("ok")).select(F.concat_ws(" / ", "source_file", "sheet").alias("s")).distinct()
    columns = layout.groupBy("name").agg(F.min(F.struct("source_file", "sheet", "position")).alias("first"),
                                         F.bool_and("ok").alias("ok")).orderBy("first").collect()
    if not all(c.ok for c in columns):
        shown = ", ".join(r.s for r in unknown.orderBy("s").take(20))
        raise ValueError(f"{unknown.count()} wide sheets with an unrecognised layout: {shown}")
    names = [c.name for c in columns]
    held = F.map_from_entries(F.collect_list(F.struct("name", "position")))
    places = (layout.groupBy("source_file", "sheet", "header_row").agg(held.alias("held"))
              .select("source_file", "sheet", "header_row",
                      F.transform(F.lit(names).cast("array<string>"), lambda n: F.col("held")[n]).alias("places")))
    data = (workbooks_named(raw, WIDE_PREFIX).join(places, ["source_file", "sheet"])
            .where(F.col("row_no") > F.col("header_row")))
    keys = ["store_code", "channel", "category", "product_code", "product_name"]
    cell = lambda place: F.try_element_at("cells", place + 1)
    typed = data.select("source_file", "sheet", "row_no", *[clean(cell(F.lit(i))).alias(c) for i, c in enumerate(keys)],
                        *[amount(cell(F.col("places")[i])).alias(n) for i, n in enumerate(names)])
    return typed.where(F.coalesce(*keys).isNotNull())
