"""Hand-written cases for the cell rules and small operators, on rows built here.

The text values below (names, ids, dates) are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from reckon.functions import parse
from reckon.functions.names import is_junk
from reckon.functions.text import clean, remove_all_ws
from reckon.operators import aggregate as agg
from reckon.operators import keys, names, reconcile, tickets
from reckon.operators.mapping import load_mapping, with_mapping
from reckon.sources import sheets

DETAIL_SCHEMA = ("period string, date_raw string, store_name string, store_code string, city string, company string, "
                 "channel string, product_code string, category string, product_name string, system_name string, "
                 "spec string, source_file string, qty double, gross double, net double, discount double")


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def detail(spark, rows):
    """Rows given as dicts; missing columns are NULL."""
    cols = [c.split()[0] for c in DETAIL_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], DETAIL_SCHEMA)


def test_clean_strips_unicode_whitespace(spark):
    assert one_col(spark, [" a b　", "\t\n", None, " x ", "x\n"], clean) == ["a b", None, None, "x", "x"]


def test_amounts(spark):
    got = one_col(spark, ["¥1,234.50", "-3", "0", "-", "N/A", "", None, "TRUE", "nan", "inf", "１２", "1e999", " 7 "],
                  parse.amount)
    assert got == [1234.5, -3.0, 0.0, None, None, None, None, None, None, None, None, None, 7.0]
    status = one_col(spark, ["¥1,234.50", "", "N/A"], parse.amount_status)
    assert status == ["number", "blank", "invalid"]


def test_months(spark):
    got = one_col(spark, ["2023/1/5", "2023年1月", "202301", "2023年1月5日", "2023-13", "2023-01-05 00:00:00", None],
                  parse.month_of)
    assert got == ["2023-01", "2023-01", None, None, None, "2023-01", None]


def test_days(spark):
    got = one_col(spark, ["45000.7", "20000", "2023-03-15 08:00:00", "TBA", " ", None], parse.day_of)
    assert got == ["2023-03-15", "20000", "2023-03-15", "TBA", None, None]


def test_ticket_keys(spark):
    keys_ = one_col(spark, ["0431234567890", "431234567890", "431234567890.0", "AB12", "000", " "], parse.ticket_key)
    assert keys_ == ["431234567890", "431234567890", "431234567890", "AB12", "0", None]
    padded = one_col(spark, ["431234567890", "12345678901234", "AB12"], parse.pad13)
    assert padded == ["0431234567890", "12345678901234", "AB12"]


def test_junk_names(spark):
    vals = ["0", "12.5", "茶", "#N/A", "测试品", "Latest", "拿铁", "12oz", "12\n", " ", "NULL"]
    assert one_col(spark, vals, is_junk) == [True, True, True, True, True, True, False, False, True, True, True]


def test_bands(spark):
    df = spark.createDataFrame([(140.0,), (140.01,), (260.0,), (260.01,), (None,), (-5.0,)], "a double")
    assert [r[0] for r in df.select(tickets.band(F.col("a"))).collect()] == ["A", "B", "B", "C", None, "A"]


def test_header_match(spark):
    got = one_col(spark, ["营业日期 (月)", "实收金额（含税）", "原系统商品名称", "商品 名称", "备注"],
                  lambda c: sheets.header_match(remove_all_ws(c))["target"])
    assert got == ["营业日期", "实收金额", "系统商品名称", "商品名称", None]


def test_resolve_names(spark):
    d = detail(spark, [
        {"product_code": "1", "period": "2023-01", "product_name": "Latte"},
        {"product_code": "1", "period": "2023-02", "product_name": "0"},
        {"product_code": "2", "period": "2023-01", "product_name": "-", "system_name": "Mocha"},
        {"product_code": "3", "period": "2023-01", "product_name": "N/A", "system_name": "test"},
        {"product_code": "4", "period": None, "product_name": "Tea"},
    ])
    got = {r.product_code: (r.name, r.source) for r in names.resolve_names(d).collect()}
    assert got == {"1": ("Latte", "product_name"), "2": ("Mocha", "system_name"), "3": (None, "none"),
                   "4": (None, "none")}


def test_pivot_keeps_null_apart_from_zero(spark):
    long = spark.createDataFrame(
        [("s", "c", "k", "p", "n", "2023-01", 1.0, 10.0, 9.0), ("s", "c", "k", "p", "n", "2023-01", -1.0, -10.0, -9.0)],
        "store_code string, channel string, category string, product_code string, product_name string, "
        "period string, qty double, gross double, net double")
    wide = agg.pivot_periods(long, ["2023-01", "2023-02"])
    row = wide.collect()[0]
    assert row["qty_sum_2023_01"] == 0.0 and row["qty_sum_2023_02"] is None
    back = agg.unpivot_periods(wide).collect()
    assert [(r.period, r.qty) for r in back] == [("2023-01", 0.0)]


def test_split_rollup_fills_absent_channel_with_zero(spark):
    long = spark.createDataFrame([("2023-01", "s", "01咖啡饮品", "n", "堂食", 2.0, 20.0, 18.0)],
                                 "period string, store_code string, category string, product_name string, "
                                 "channel string, qty double, gross double, net double")
    r = agg.split_rollup(long).collect()[0]
    assert (r.qty_dine_in, r.qty_delivery, r.net_delivery) == (2.0, 0.0, 0.0)


def test_plan_parts(spark):
    d = detail(spark, [{"period": p} for p, n in [("2023-01", 4), ("2023-02", 4), ("2023-03", 12), ("2023-04", 1)]
                       for _ in range(n)])
    got = [(r.period, r.part, r.label, r.part_rows) for r in agg.plan_parts(d, cap=10).orderBy("period").collect()]
    assert got == [("2023-01", 1, "2023-01~2023-02", 8), ("2023-02", 1, "2023-01~2023-02", 8),
                   ("2023-03", 2, "2023-03", 12), ("2023-04", 3, "2023-04", 1)]


def test_duplicate_summary_counts_excess(spark):
    base = {"period": "2023-01", "product_code": "1", "net": 10.0}
    d = detail(spark, [dict(base, source_file="a"), dict(base, source_file="a"), dict(base, source_file="b")])
    got = {r.preset: (r.groups, r.excess_rows, r.excess_net) for r in keys.duplicate_summary(d).collect()}
    assert got["all_but_file"] == (1, 2, 20.0)


def test_attribute_drift_blank_only(spark):
    d = detail(spark, [{"product_code": "1", "product_name": " ", "source_file": "f"},
                       {"product_code": "1", "product_name": "A", "source_file": "f"},
                       {"product_code": "2", "product_name": None, "source_file": "f"},
                       {"product_code": "2", "product_name": "A", "source_file": "f"},
                       {"product_code": "2", "product_name": "B", "source_file": "f"}])
    r = [x for x in keys.attribute_drift(d).collect() if x.scope == "overall" and x.attribute == "product_name"][0]
    assert (r.codes, r.drift, r.blank_only, r.real) == (2, 2, 1, 1)


def test_blank_row_layout(spark):
    raw = spark.createDataFrame([("f", "s", 1, ["x"]), ("f", "s", 2, [" "]), ("f", "s", 3, ["y"]),
                                 ("f", "s", 4, []), ("f", "s", 5, [None])],
                                "source_file string, sheet string, row_no long, cells array<string>")
    r = sheets.blank_row_layout(raw).collect()[0]
    assert (r.rows, r.data_rows, r.interior_blank, r.trailing_blank) == (5, 2, 1, 2)


def test_reconcile_tolerance(spark):
    d = detail(spark, [{"qty": 1.0, "gross": 10.0, "net": 10.0}])
    a1 = spark.createDataFrame([(1.0, 10.0, 10.004, 1)], "qty double, gross double, net double, detail_rows long")
    a2 = spark.createDataFrame([(1.0, 10.0, 10.006, 1)], "qty double, gross double, net double, detail_rows long")
    ok1 = {r.measure: r.ok for r in reconcile.reconcile_totals(d, a1).collect()}
    ok2 = {r.measure: r.ok for r in reconcile.reconcile_totals(d, a2).collect()}
    assert ok1["net"] and not ok2["net"]


def test_gap_day_truncates_toward_zero(spark):
    t = spark.createDataFrame([("F", "f.xlsx", g) for g in (-0.5, 0.9, -1.0, 40.0, 3.7)],
                              "folder string, source_file string, gap_days double").withColumn(
        "gap_days_alt", F.lit(None).cast("double"))
    h = spark.createDataFrame([("f.xlsx", 0, "Days Gap")], "source_file string, position long, header string")
    a = spark.createDataFrame([("r", "DAY_GAP", "Days Gap")], "source string, alias string, canonical string")
    got = sorted((r.day, r.rows) for r in tickets.gap_histogram(t, h, a).collect())
    assert got == [(0, 2), (3, 1)]


def test_classify_overlap_classes(spark):
    rows = [("A", "1", "F1", "2023-01-01"), ("B", "1", "F1", "2023-01-01"),
            ("A", "2", "F1", "2023-01-01"), ("B", "2", "F2", "2023-01-01"),
            ("A", "3", "F1", "2023-01-01"), ("B", "3", "F1", "2023-01-02")]
    t = spark.createDataFrame(rows, "folder string, tkt_num string, flight_no string, flight_date string")
    r = tickets.classify_overlap(t).collect()[0]
    assert (r.shared, r.exact, r.same_day, r.different) == (3, 1, 1, 1)


def test_channel_map_never_multiplies_rows(spark):
    raw = spark.createDataFrame([("orig", "mapped"), ("堂食", "dine_in"), ("堂食 ", "dine_in"), ("(空白)", "dine_in"),
                                 ("自提", " "), ("美团", "delivery"), ("美团", "dine_in")], "orig string, mapped string")
    m = load_mapping(raw)
    d = detail(spark, [{"channel": "堂食　"}, {"channel": None}, {"channel": "美团"}, {"channel": "自提"}])
    out = [r.channel for r in with_mapping(d, "channel", m).collect()]
    assert sorted(out, key=str) == sorted(["dine_in", "dine_in", "美团", "自提"], key=str)


def test_workbook_parser_reads_shared_strings_numbers_and_dates():
    import io
    import zipfile

    from reckon.sources.workbooks import parse_workbook

    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/'
                   'relationships"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   'relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}><si><t>营业日期</t></si></sst>")
        z.writestr("xl/styles.xml", f'<styleSheet {ns}><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="s"><v>0</v></c>'
                   '<c r="C1"><v>12.5</v></c></row><row r="3"><c r="B3" s="1"><v>45000</v></c>'
                   '<c r="C3" t="b"><v>1</v></c></row></sheetData></worksheet>')
    rows = list(parse_workbook("made_up.xlsx", buf.getvalue()))
    assert rows == [("made_up.xlsx", "S", 1, ["营业日期", None, "12.5"], None),
                    ("made_up.xlsx", "S", 2, [], None),
                    ("made_up.xlsx", "S", 3, [None, "2023-03-15 00:00:00", "TRUE"], None)]


def test_overlap_lists_pairs_without_shared_tickets(spark):
    rows = [("A", "1", "F1", "2023-01-01"), ("B", "1", "F1", "2023-01-01"), ("C", "9", "F9", "2023-02-02")]
    t = spark.createDataFrame(rows, "folder string, tkt_num string, flight_no string, flight_date string")
    got = {(r.folder_a, r.folder_b): (r.shared, r.exact_share) for r in tickets.classify_overlap(t).collect()}
    assert got == {("A", "B"): (1, 1.0), ("A", "C"): (0, None), ("B", "C"): (0, None)}


def test_filter_scope_refuses_empty_result(spark):
    import pytest

    from reckon.operators.wide import EmptyScope, filter_scope

    df = spark.createDataFrame([("01咖啡饮品", 1.0), ("03烘焙轻食", 2.0)], "category string, qty double")
    assert filter_scope(df, ["01咖啡饮品"]).count() == 1
    with pytest.raises(EmptyScope):
        filter_scope(df, ["99其他"])


def test_wide_long_round_trip_is_exact(spark):
    periods = ["2023-01", "2023-02", "2023-03"]
    cols = [agg.wide_column(m, p) for m in agg.MEASURES for p in periods]
    schema = ", ".join(["store_code string", "channel string", "category string", "product_code string",
                        "product_name string"] + [f"{c} double" for c in cols])
    # Made-up rows: a netted-out month (0), an empty month (NULL) and a NULL key.
    rows = [("s1", "堂食", "c", "1", "n1", 1.0, 0.0, None, 10.0, 0.0, None, 9.0, 0.0, None),
            ("s2", "外卖", "c", "2", None, None, 2.0, 3.0, None, 20.0, 30.0, None, 18.0, 27.0)]
    w = spark.createDataFrame(rows, schema)
    back = agg.pivot_periods(agg.unpivot_periods(w, periods), periods)
    assert back.select(*w.columns).exceptAll(w).count() == 0 and w.exceptAll(back.select(*w.columns)).count() == 0


@pytest.mark.parametrize("values", [[], [2.0], [-3.5, 0.25], [5.0] * 4 + [1e6, -2.0, 0.1], [x / 7 for x in range(-40, 61)]])
def test_upper_median_takes_the_middle_value(spark, values):
    from reckon.operators.tickets import _upper_median
    table = spark.createDataFrame([(v,) for v in values], "v double")
    assert _upper_median(table, "v", "m").first().m == (sorted(values)[len(values) // 2] if values else None)
