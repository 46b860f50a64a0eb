"""Jobs on small made-up tables, against rows worked out by hand."""

import pytest

from reckon.operators import detector, keys, names, tickets
from reckon.operators.reconcile import CheckFailed
from reckon.plans import delivery
from reckon.streaming.control_totals import running_totals

TICKET = ["folder", "source_file", "tkt_num", "tkt_set_num", "flight_no", "flight_date", "flight_yearmonth",
          "flight_dep_station", "flight_arr_station"]
SALE = ["period", "date_raw", "store_name", "store_code", "city", "company", "channel", "product_code", "category",
        "product_name", "system_name", "spec", "source_file"]
AMOUNTS = ["qty", "gross", "net", "discount"]


def table(spark, texts, rows, numbers=()):
    """Rows given as dicts; columns left out are NULL."""
    schema = ", ".join([f"{c} string" for c in texts] + [f"{c} double" for c in numbers])
    return spark.createDataFrame([tuple(r.get(c) for c in [*texts, *numbers]) for r in rows], schema)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def sale(code, period, net, **more):
    return {"product_code": code, "period": period, "net": net, "store_code": "S", "channel": "c", "category": "k", **more}


def headers(spark, *pairs):
    return spark.createDataFrame([(f, i, h) for i, (f, h) in enumerate(pairs)], "source_file string, position bigint, header string")


def aliases(spark):
    return spark.createDataFrame([("a", "CPN", "COUPON_NUMBER")], "source string, alias string, canonical string")


def test_key_ambiguity(spark):
    def row(file, number, group, flight, day):
        return {"folder": "x", "source_file": file, "tkt_num": number, "tkt_set_num": group, "flight_no": flight, "flight_date": day}

    t = table(spark, TICKET, [
        row("f1", "0123", "S1", "A1", "2023-01-05"), row("f1", "123.0", "S1", " A1 ", "2023-01-06"),
        row("f1", "7", "S2", "B2", None), row("f1", "7", "S2", "B2", None), row("f2", "7", "S2", "B2", "2023-02-01"),
        row("f1", " ", "S3", "B2", "2023-02-01")])
    found = tickets.key_ambiguity(t, headers(spark, ("f1", "TKT"), ("f2", " cpn ")), aliases(spark))
    assert rows(found, "preset") == [("ticket_flight", 2, 1, 0.5), ("ticket_set", 2, 2, 1.0)]


def test_format_match_loss(spark):
    t = table(spark, TICKET, [{"folder": f, "tkt_num": n} for f, n in [
        ("x", "0000000000123"), ("x", "123"), ("x", "456"), ("y", " 123"), ("y", "0000000000456"), ("z", "AB1")]])
    assert rows(tickets.format_match_loss(t), "folder_a", "folder_b") == [
        ("x", "y", 2, 1, 1, 1, 0), ("x", "z", 0, 0, 0, 1, 0), ("y", "z", 0, 0, 0, 0, 0)]


def test_check_digit_rates(spark):
    t = table(spark, TICKET, [{"tkt_num": n} for n in ("0000000000000", "0000000000011", "A1", None)])
    assert rows(tickets.check_digit_rates(t), "population", "rule") == [
        *[("padded", r, 0, 0, None, "holds") for r in ("r1", "r2", "r3", "r4", "r5")],
        ("width13", "r1", 2, 2, 1.0, "holds"), ("width13", "r2", 2, 2, 1.0, "holds"), ("width13", "r3", 2, 1, 0.5, "holds"),
        ("width13", "r4", 2, 1, 0.5, "holds"), ("width13", "r5", 2, 2, 1.0, "holds")]


def test_route_overlap(spark):
    def row(folder, number, flight, day, arrival="NRT"):
        return {"folder": folder, "tkt_num": number, "flight_no": flight, "flight_date": day,
                "flight_dep_station": "HKG", "flight_arr_station": arrival}

    t = table(spark, TICKET, [
        row("x", "1", "A1", "2023-01-05"), row("y", "01", "B9", "44931"),  # a codeshare: same day and route
        row("x", "2", "A1", "2023-01-05"), row("y", "2", "A1", "2023-01-05"),
        row("x", "3", "A1", "2023-01-05", None), row("y", "3", "B2", "2023-01-05", None), row("y", "4", "A1", "2023-01-05")])
    assert rows(tickets.route_overlap(t), "folder_a") == [("x", "y", 3, 2, 1)]


def test_month_coverage(spark):
    t = table(spark, TICKET, [{"folder": "x", "source_file": f, "flight_yearmonth": m} for f, m in [
        ("f1", "2023-11"), ("f1", " 2024-02"), ("f1", "2024-13"), ("f1", None), ("f1", ""), ("f2", "2023-12")]])
    found = tickets.month_coverage(t, headers(spark, ("f1", "Flight YearMonth"), ("f2", "other")), aliases(spark))
    every = (6, "2023-11", "2024-02", 3, 1, "2024-01", 1, 2, 1)
    assert rows(found, "level", "scope") == [
        ("file", "f1", 5, "2023-11", "2024-02", 2, 2, "2023-12|2024-01", 1, 2, 0),
        ("file", "f2", 1, "2023-12", "2023-12", 1, 0, "", 0, 0, 1), ("folder", "x", *every), ("overall", "all", *every)]


def test_activity_of_product_keys(spark):
    d = table(spark, SALE, [
        sale("P1", "2023-01", 4.0), sale("P1", "2023-01", 6.0), sale("P1", None, 5.0), sale("P2", "2023-01", 10.0),
        sale("P2", "2023-02", None), sale("P2", "2023-03", 20.0), sale("P3", None, 99.0)], AMOUNTS)
    assert rows(keys.long_tail(d), "bucket") == [
        ("1", 1, 15.0, 0.5, 15 / 45), ("13+", 0, 0.0, 0.0, 0.0), ("2-3", 1, 30.0, 0.5, 30 / 45), ("4-6", 0, 0.0, 0.0, 0.0),
        ("7-12", 0, 0.0, 0.0, 0.0)]
    assert rows(keys.retention_curve(d), "bucket") == [("1", 1, 2, 1.0, 1.0, True), ("2-3", 3, 1, 0.5, 30 / 45, True)]


def test_distinct_counts_of_keys(spark):
    d = table(spark, SALE, [
        sale("P1", "2023-01", 1.0, source_file="a"), sale("P1", "2023-01", 1.0, source_file="b"),
        sale("P1", "2023-02", 1.0, source_file="b"), sale(None, None, 1.0, source_file="b", store_code="T")], AMOUNTS)
    assert rows(keys.key_cardinality(d), "scope") == [
        ("a", 1, 1, 1, 1, 1, 0, 1, 1), ("b", 3, 2, 1, 1, 1, 0, 2, 3), ("overall", 4, 2, 1, 1, 1, 0, 2, 3)]
    assert rows(keys.grain_by_period(d), "period") == [
        ("2023-01", 2, 1, 2.0, 0, 0, 0, 0, False), ("2023-02", 1, 1, 1.0, 0, 0, 0, 0, False)]


def test_sample_groups(spark):
    cols = ["details_file", "duplicate_set_key", "flight_date", "tkt_num", "flight_no", "proposed_adjustment", "row_no"]
    d = table(spark, cols, [{"details_file": "d", "duplicate_set_key": k, "flight_date": day, "row_no": str(i)} for i, (k, day) in enumerate([
        ("G2", "2023-01-05"), ("G1", "2023-01-05"), (" G2", "44931"), ("G1", None), ("G3", "2023-01-05"), (" ", "2023-01-05")], 1)],
        ["total_amount_hkd"])
    found = detector.sample_groups(d.withColumn("row_no", d.row_no.cast("bigint")), n=1)
    assert rows(found.select("row_no", "class", "group_rank"), "row_no") == [
        (1, "same_day", 1), (2, "different_day", 1), (3, "same_day", 1), (4, "different_day", 1)]


def test_name_review(spark):
    d = table(spark, SALE, [
        sale("C1", "2023-01", 0.5, product_name="Tea"), sale("C1", "2023-02", 0.5, product_name="Coffee"),
        sale("C2", "2023-01", 5.0, product_name="x"), sale("C2", "2023-02", None, product_name="Latte"),
        sale("C3", "2023-01", 9.0, system_name="Mocha"), sale("C4", "2023-01", 2.0, product_name="a Test"),
        sale("C5", "2023-01", 100.0, product_name="Flat white"), sale(None, "2023-01", 7.0, product_name="Water")], AMOUNTS)
    review = names.name_review(d)
    shown = ["product_code", "status", "chosen_name", "good_names", "junk_names", "blank_rows", "months", "net"]
    assert rows(review.select(shown), "product_code") == [
        ("C1", "several_names", "Coffee", 2, 0, 0, 2, 1.0), ("C2", "has_junk", "Latte", 1, 1, 0, 2, 5.0),
        ("C3", "system_fallback", "Mocha", 0, 0, 1, 1, 9.0), ("C4", "no_name", None, 0, 1, 0, 1, 2.0),
        ("C5", "normal", "Flat white", 1, 0, 0, 1, 100.0)]
    assert [r.product_code for r in names.review_queue(review).collect()] == ["C3", "C2", "C4", "C1"]


def test_star_schema_is_refused_while_a_code_is_ambiguous(spark, scratch):
    channels = spark.createDataFrame([("c", "shop")], "orig string, mapped string")
    sold = [sale("P1", "2023-01", 1.5, product_name="Tea"), sale("P1", "2023-02", 2.5, product_name="Tea")]
    delivery.run_star_schema(table(spark, SALE, sold, AMOUNTS), channels, f"{scratch}/star")
    read = lambda name: spark.read.parquet(f"{scratch}/star/{name}")
    assert rows(read("fact_sales").select("channel", "net"), "net") == [("shop", 1.5), ("shop", 2.5)]
    assert rows(read("dim_product"), "product_code") == [("P1", "Tea", "k")]
    assert (read("dim_store").count(), read("dim_date").count()) == (1, 2)
    with pytest.raises(CheckFailed):
        delivery.run_star_schema(table(spark, SALE, [*sold, sale("P1", "2023-02", 1.0, category="other")], AMOUNTS), channels,
                                 f"{scratch}/refused")


def test_running_totals_are_exact(spark):
    rows = [("2023-01", "2023-01-05", 0.1, 1e9, None, -0.3)] * 10 + [(None, "soon", 0.2, None, None, 0.1)]
    df = spark.createDataFrame(rows, "period string, date_raw string, qty double, gross double, net double, discount double")
    got = {tuple(r) for r in running_totals(df).collect()}
    assert got == {("2023-01", 10, 1.0, 1e10, 0.0, -3.0), ("unparsed", 1, 0.2, 0.0, 0.0, 0.1), ("total", 11, 1.2, 1e10, 0.0, -2.9)}


def test_codes_with_several_values_break_the_dependency(spark):
    rows = [("1", "b", "x"), ("1", "a", "x"), ("1", "b", None), ("2", None, "x"), ("2", "a", "x"), (None, "a", "x"), (None, "b", "y"),
            ("3", "", "x"), ("3", "c", "y")]
    df = spark.createDataFrame(rows, "product_code string, product_name string, category string")
    got = {(r.attribute, r.product_code, r.n_values, r["values"]) for r in keys.check_dependency(df).collect()}
    assert got == {("product_name", "1", 2, "a|b"), ("product_name", "3", 2, "|c"), ("category", "3", 2, "x|y")}
