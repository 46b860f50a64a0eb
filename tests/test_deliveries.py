"""Whole deliveries against plain Python over the same rows, and what makes them fail."""

import csv
from collections import defaultdict
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reckon.operators import aggregate as agg
from reckon.operators import stores
from reckon.operators.reconcile import CheckFailed
from reckon.plans import delivery
from reckon.sources import sheets

MEASURES = ["qty", "gross", "net"]


def null(x):
    return None if pd.isna(x) else x


def merchandise(wide: pd.DataFrame, cap: int) -> list[tuple]:
    """Part, label, place and key of every delivered row, and its measures."""
    sums = defaultdict(lambda: [0.0] * 3)
    for row in wide[wide.category.isin(agg.MERCHANDISE_CATEGORIES)].to_dict("records"):
        for p in agg.month_list():
            values = [null(row[f"{m}_sum_{p.replace('-', '_')}"]) for m in MEASURES]
            if any(v is not None for v in values):
                key = (p, *[null(row[c]) for c in ("store_code", "category", "product_name")])
                sums[key] = [a + (v or 0) for a, v in zip(sums[key], values)]
    months, parts = defaultdict(list), []
    for key in sums:
        months[key[0]].append(key)
    for month in sorted(months):
        if not parts or sum(len(months[m]) for m in parts[-1]) + len(months[month]) > cap:
            parts.append([])
        parts[-1].append(month)
    rows = []
    for number, part in enumerate(parts, 1):
        label = part[0] if len(part) == 1 else f"{part[0]}~{part[-1]}"
        keys = sorted((k for m in part for k in months[m]), key=lambda k: ([x or "" for x in k], [x is not None for x in k]))
        rows += [(number, label, i, *k, *[round(v, 6) for v in sums[k]]) for i, k in enumerate(keys, 1)]
    return rows


@pytest.mark.parametrize(("folder", "cap"), [("sf0.01", 700), ("odd", agg.PART_ROW_CAP)])
def test_merchandise_files_hold_every_row_in_order(spark, data_root, scratch, folder, cap):
    path = data_root / folder / "wide_sheet.parquet"
    got = delivery.run_merchandise_delivery(spark.read.parquet(str(path)), scratch, cap=cap)
    want = merchandise(pd.read_parquet(path), cap)
    cents = lambda rows: sorted((*r[:3], *[x or "" for x in r[3:7]], *[round(100 * v) for v in r[-3:]]) for r in rows)
    assert cents(map(tuple, got.collect())) == cents(want)
    files = sorted(Path(scratch, "files").glob("*.csv"))
    assert [f.stem for f in files] == sorted({r[1] for r in want})
    for f in files:
        assert f.read_bytes().startswith(b"\xef\xbb\xbfperiod,")
        with f.open(encoding="utf-8-sig", newline="") as lines:
            keys = [tuple(r[:4]) for r in list(csv.reader(lines))[1:]]
        assert keys == [tuple(x or "" for x in r[3:7]) for r in want if r[1] == f.stem]


def test_merchandise_needs_rows_in_scope(spark, data_root, scratch):
    wide = spark.read.parquet(str(data_root / "sf0.001" / "wide_sheet.parquet"))
    with pytest.raises(CheckFailed, match="no rows"):
        delivery.run_merchandise_delivery(wide, scratch, scope=["nothing"])


def test_workbooks_become_a_delivery_without_losing_an_amount(spark, data_root, scratch):
    folder = str(data_root / "sf0.01")
    raw, channels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("sheet_rows", "channel_map"))
    got, report = delivery.run_workbook_delivery(raw, channels, scratch)
    detail = sheets.ingest_detail(raw).where(F.col("category").isin(agg.BEVERAGE_CATEGORIES)).toPandas()
    inside = detail[detail.period.isin(agg.month_list())]
    out = got.toPandas()
    refused = spark.read.parquet(f"{scratch}/refused").toPandas()
    for m in MEASURES:
        assert out[m].sum() == pytest.approx(inside[m].sum())
        assert refused[m].sum() == pytest.approx(detail[m].sum() - inside[m].sum())
        per_month = inside.groupby("period")[m].sum()
        assert out.groupby("period")[m].sum().to_dict() == pytest.approx(per_month.to_dict())
        assert (out[f"{m}_dine_in"].abs().sum() > 0) and (out[f"{m}_delivery"].abs().sum() > 0)
    assert not out.duplicated(["period", "store_code", "category", "product_name"]).any()
    assert {"skipped_sheets", "headers", "unmapped_channels", "name_sources"} <= set(report.tables)


def test_wide_table_and_refused_rows_make_up_the_aggregate(spark, data_root, scratch):
    folder = str(data_root / "sf0.01")
    detail, channels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("pos_detail", "channel_map"))
    wide = delivery.run_wide_delivery(detail, channels, scratch)
    assert wide.columns == [*agg.KEY, *[agg.wide_column(m, p) for m in MEASURES for p in agg.month_list()]]
    aggregate = spark.read.parquet(f"{scratch}/aggregate")
    refused = spark.read.parquet(f"{scratch}/refused")
    columns = [*agg.KEY, "period", *MEASURES]
    back = agg.unpivot_periods(wide).select(*columns).unionByName(refused.select(*columns))
    assert refused.count() > 0 and back.count() == aggregate.count()
    assert back.exceptAll(aggregate.select(*columns)).count() == 0


def test_store_versions_pass_over_gaps_and_missing_texts(spark):
    rows = [("1", "2023-01", "A", "X", None, 1.0), ("1", "2023-01", "B", None, None, 2.0), ("1", "2023-04", None, None, None, None),
            ("1", "2023-05", "C", None, "Z", 4.0), ("1", "2023-06", "B", "X", "Z", 8.0), ("1", None, "Q", "X", "Z", 8.0),
            (None, "2023-01", "Q", "X", "Z", 8.0), ("2", "2023-02", None, None, None, 5.0)]
    table = spark.createDataFrame(rows, "store_code string, period string, store_name string, city string, company string, net double")
    assert sorted(map(tuple, stores.store_history(table).collect())) == [
        ("1", 1, "B", "X", None, "2023-01", "2023-04", False, 2, 3.0), ("1", 2, "C", "X", "Z", "2023-05", "2023-05", False, 1, 4.0),
        ("1", 3, "B", "X", "Z", "2023-06", "2023-06", True, 1, 8.0), ("2", 1, None, None, None, "2023-02", "2023-02", True, 1, 5.0)]
