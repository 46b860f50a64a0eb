"""Pairs of files that share rows or tickets, also where one ticket stands in all of them."""
from reckon.operators.stores import find_resent_workbooks

TICKETS = "source_file string, tkt_num string, flight_no string, flight_date string"


def test_resent_workbooks_count_repeats(spark):
    rows = [("a", "X", 2.0)] * 2 + [("a", "Y", 1.0)] + [("b", "X", 2.0)] * 3 + [("c", "Y", 1.0), ("c", None, None), ("a", None, None)]
    got = {tuple(r) for r in find_resent_workbooks(spark.createDataFrame(rows, "source_file string, name string, net double")).collect()}
    assert got == {("a", "b", 3, 3, 2, 2 / 3, 4.0), ("a", "c", 3, 1, 1, 1.0, 1.0)}
