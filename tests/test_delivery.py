"""The delivery checks and the gate in front of a delivery, on small tables with faults made up for the tests."""

import pytest
from pyspark.sql import functions as F

from reckon.operators import aggregate as agg
from reckon.operators import verify
from reckon.operators.reconcile import CheckFailed
from reckon.plans import delivery

AMOUNTS = [f"{m}{c}" for c in ("", "_dine_in", "_delivery") for m in ("qty", "gross", "net")]
COFFEE, OTHER_DRINKS = agg.BEVERAGE_CATEGORIES


def wide_table(spark, rows):
    """Rows of (store, channel, category, name, {month: (qty, gross, net)})."""
    months = agg.month_list()
    columns = [agg.wide_column(m, p) for m in ("qty", "gross", "net") for p in months]
    data = [(store, channel, category, "p-" + name, name,
             *[cells.get(p, (None,) * 3)[i] for i in range(3) for p in months]) for store, channel, category, name, cells in rows]
    return spark.createDataFrame(data, "store_code string, channel string, category string, product_code string, "
                                       "product_name string, " + ", ".join(f"{c} double" for c in columns))


def delivered_table(spark, rows):
    """Rows of (sheet, row, month, store, category, name, nine amounts) of one workbook."""
    return spark.createDataFrame([("book", *r) for r in rows], "delivery_file string, sheet_no long, row_no long, period string, "
                                 "store_code string, category string, product_name string, "
                                 + ", ".join(f"{a} double" for a in AMOUNTS))


@pytest.fixture()
def source(spark):
    return wide_table(spark, [
        ("s1", "堂食", COFFEE, "latte", {"2022-01": (2.0, 20.0, 18.5), "2022-02": (1.0, 10.0, 9.0)}),
        ("s1", "外卖", COFFEE, "latte", {"2022-01": (1.0, 10.0, 8.0)}),
        ("s1", "堂食", OTHER_DRINKS, "tea", {"2022-01": (3.0, 9.0, 9.0)}),
        ("s1", "自提", "snacks", "cake", {"2022-01": (5.0, 5.0, 5.0)})])


SOUND = [(1, 6, "2022-01", "s1", COFFEE, "latte", 3.0, 30.0, 26.5, 2.0, 20.0, 18.5, 1.0, 10.0, 8.0),
         (1, 7, "2022-01", "s1", OTHER_DRINKS, "tea", 3.0, 9.0, 9.0, 3.0, 9.0, 9.0, 0.0, 0.0, 0.0),
         (2, 6, "2022-02", "s1", COFFEE, " latte ", 1.0, 10.0, 9.0, 1.0, 10.0, 9.0, None, None, None)]


def failures(delivered, source):
    return {r["check"]: r.failures for r in verify.verify_delivery(delivered, source).collect() if r.failures}


def test_a_sound_delivery_passes_every_check(spark, source):
    rows = verify.verify_delivery(delivered_table(spark, SOUND), source).collect()
    assert len(rows) == 16 and all(r.ok for r in rows)


def test_each_fault_is_counted_by_its_check(spark, source):
    swapped = [(1, 6, *SOUND[1][2:]), (1, 7, *SOUND[0][2:]), SOUND[2]]
    assert failures(delivered_table(spark, swapped), source) == {"disorder": 1, "verdict": 1}
    late = [(2, 6, *SOUND[0][2:]), (2, 7, *SOUND[1][2:]), (1, 6, *SOUND[2][2:])]  # sheets in the wrong order
    assert failures(delivered_table(spark, late), source) == {"disorder": 1, "verdict": 1}
    # The second copy opens the next sheet and doubles three sums of the month, in total and for one channel.
    doubled = [*SOUND[:2], (2, 5, *SOUND[1][2:]), SOUND[2]]
    assert failures(delivered_table(spark, doubled), source) == {
        "duplicate_key": 1, "month_totals": 3, "channel_totals": 3, "verdict": 3}
    odd = [*SOUND, (2, 7, "2025-07", "s1", "snacks", None, 0.0, -1.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)]
    assert failures(delivered_table(spark, odd), source) == {
        "extra_month": 1, "stray_category": 1, "channel_split": 1, "blank_name": 1, "negative_gross": 1,
        "net_over_gross": 1, "zero_qty_amount": 1, "verdict": 3}


def test_an_empty_delivery_lacks_every_total(spark, source):
    got = failures(delivered_table(spark, []), source)
    assert got == {"month_totals": 6, "channel_totals": 9, "missing_category": 2, "verdict": 2}


def test_differences_name_the_month_with_both_sums(spark, source):
    short = [SOUND[0], SOUND[1]]
    got = verify.compare_totals(delivered_table(spark, short), source).where("differs and channel = 'all'").collect()
    assert {(r.period, r.measure, float(r.source), float(r.delivered)) for r in got} == {
        ("2022-02", "qty", 1.0, 0.0), ("2022-02", "gross", 10.0, 0.0), ("2022-02", "net", 9.0, 0.0)}


def test_a_delivery_is_written_in_order_and_released(spark, source, scratch):
    report = delivery.run_sku_delivery(source, scratch)
    assert all(r["ok"] for r in report.tables["delivery_checks"])
    stored = delivery.stored_delivery(spark, scratch).orderBy("sheet_no", "row_no").collect()
    assert [(r.period, r.product_name) for r in stored] == [("2022-01", "latte"), ("2022-01", "tea"), ("2022-02", "latte")]
    assert spark.read.parquet(f"{scratch}/checks/monthly_totals").count() == 2


def test_faulty_deliveries_are_not_released(spark, source, scratch):
    with pytest.raises(CheckFailed, match="month_totals"):
        delivery.run_delivery_checks(delivered_table(spark, SOUND[:2]), source, f"{scratch}/a")
    dine_in_only = source.where(F.col("channel") == "堂食")
    with pytest.raises(CheckFailed, match="in-scope channels"):
        delivery.run_sku_delivery(dine_in_only, f"{scratch}/b")


def test_wide_table_keeps_absent_months_apart_from_netted_ones(spark, data_root, scratch):
    schema = ("period string, date_raw string, store_name string, store_code string, city string, company string, "
              "channel string, product_code string, category string, product_name string, system_name string, "
              "spec string, source_file string, qty double, gross double, net double, discount double")
    row = lambda month, net: (month, month, "n", "s1", "c", "co", "堂食", "p1", COFFEE, "latte", None, None, "f", 1.0, net, net, 0.0)
    channels = spark.read.parquet(str(data_root / "sf0.001" / "channel_map.parquet"))
    detail = spark.createDataFrame([row("2022-01", 5.0), row("2022-01", -5.0), row("2022-03", 0.1), row("2022-03", 0.2)], schema)
    delivery.run_wide_table(detail, channels, f"{scratch}/wide")
    got = spark.read.parquet(f"{scratch}/wide").first()
    assert (got.net_sum_2022_01, got.net_sum_2022_02, got.net_sum_2022_03) == (0.0, None, 0.3)
    with pytest.raises(Exception, match="no column for period NULL"):
        delivery.run_wide_table(detail.unionByName(spark.createDataFrame([row(None, 1.0)], schema)), channels, f"{scratch}/no")
