"""Departure, workbook and store comparisons against results worked out by hand."""

from reckon.operators import stores


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


# Made-up ticket rows: ticket, flight, day, file, folder, tax.
TICKETS = [("0123", "A1", "2023-01-05 00:00:00", "f1", "x", 10.0), ("123.0", "A1", "44931", "f2", "x", None),
           ("123", "A1", "2023-01-05", "f3", "y", 5.0), ("9", "B2", "2023-02-01", "f1", "x", 1.0),
           ("9", "B2", "2023-02-01", "f1", "x", 0.0), ("7", "C3", "2023-03-01", "f1", "x", 1.0),
           ("7", "C4", "2023-03-01", "f2", "x", 1.0), (None, "A1", "2023-01-05", "f1", "x", 1.0), ("5", None, None, "f1", "x", 1.0),
           ("5", None, None, "f1", "x", 1.0)]
DETAILS = [("d", "123", "A1", "2023-01-05", "Adjust now", 7.0), ("d", "7", "C3", "2023-03-01", " Adjust", None),
           ("d", "8", "Z", "2023-03-01", "Adjust", 2.0), ("d", "8", None, "2023-03-01", "Adjust", 1.0),
           ("d", "9", "B2", "2023-02-01", "Keep", 3.0)]


def tickets(spark):
    return spark.createDataFrame(TICKETS, "tkt_num string, flight_no string, flight_date string, source_file string, "
                                          "folder string, collected_tax double")


def details(spark):
    return spark.createDataFrame(DETAILS, "details_file string, tkt_num string, flight_no string, flight_date string, "
                                          "proposed_adjustment string, total_amount_hkd double")


def test_resent_workbooks(spark):
    sold = [("a", "X", 2.0)] * 2 + [("a", "Y", 1.0)] + [("b", "X", 2.0)] * 3 + [("c", "Z", 1.0), ("c", None, None), ("a", None, None)]
    found = stores.find_resent_workbooks(spark.createDataFrame(sold, "source_file string, product string, net double"))
    assert rows(found, "file_a") == [("a", "b", 3, 3, 2, 2 / 3, 4.0)]


def test_same_store_growth(spark):
    sold = [("1", "2022-03", "P", 10.0), ("1", "2023-03", "Q", 15.0), ("2", "2023-03", "Q", 99.0), ("3", "2022-03", None, 5.0),
            ("3", "2023-03", None, None), ("4", "2022-03", "Q", 10.0), ("4", "2023-03", "Q", 5.0), (None, "2023-03", "Q", 1.0)]
    found = stores.same_store_growth(spark.createDataFrame(sold, "store_code string, period string, city string, net double"))
    assert rows(found, "city") == [(None, "2023-03", 1, 0.0, 5.0, -1.0), ("Q", "2023-03", 2, 20.0, 20.0, 0.0)]


def test_name_variant_review(spark):
    sold = [("a", f"n{i}", "s", 1.0) for i in range(6)] + [("b", "n", f"s{i}", None) for i in range(7)] + [("b", "n", "s6", 2.0)]
    sold += [("c", f"n{i}", "s", 1.0) for i in range(4)] + [("d", f"n{i}", None, 1.0) for i in range(6)]
    found = stores.name_variant_review(spark.createDataFrame(
        sold, "product_code string, product_name string, system_name string, net double"))
    assert rows(found, "rank") == [("b", 1, 1, 7, 8, 2.0, "s6 | s0 | s1 | s2 | s3"), ("a", 2, 6, 1, 6, 6.0, "s"),
                                   ("d", 3, 6, 0, 6, 6.0, "")]


def test_channel_split_totals(spark):
    names = [f"{m}{part}" for m in ("qty", "gross", "net") for part in ("", "_dine_in", "_delivery")]
    sku = spark.createDataFrame([(3.0, 1.0, 2.0, 9.0, 4.0, 5.0, 8.0, 4.0, 3.0), (1.0, 1.0, 0.0, 2.0, 1.0, 0.0, 2.0, 1.0, 0.5)],
                                ", ".join(f"{n} double" for n in names))
    found = stores.channel_split_totals(sku)
    assert rows(found, "measure") == [("any", 2, 2, None, None, None), ("gross", 2, 1, 11.0, 5.0, 5.0),
                                      ("net", 2, 2, 10.0, 5.0, 3.5), ("qty", 2, 0, 4.0, 2.0, 2.0)]
    assert rows(stores.channel_split_totals(sku.where("false")), "measure")[1] == ("gross", 0, 0, 0.0, 0.0, 0.0)
