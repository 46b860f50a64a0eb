"""Jobs whose result has no SQL statement: checked against brute force in pandas,
exact round trips, restarts, or injected faults."""

import math
import unicodedata

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reckon.operators import aggregate as agg
from reckon.operators import reconcile, wide
from reckon.plans import delivery, reports, sales, stateful, tickets
from reckon.sources import reload, sheets
from reckon.streaming.control_totals import stream_control_totals
from tests.frames import diff_tables

KEY = ["store_code", "channel", "category", "product_code", "product_name"]


def test_approx_key_cardinality_within_five_percent(spark, sf001):
    got = sales.approx_key_cardinality(spark, sf001).toPandas().set_index("period")
    d = pd.read_parquet(f"{sf001}/pos_detail.parquet")
    d = d[d.period.notna()]
    keys = d[KEY].astype(object).where(d[KEY].notna(), "\0").apply(tuple, axis=1)
    exact_keys = keys.groupby(d.period).nunique()
    exact_codes = d.groupby("period").product_code.nunique()
    for p in exact_keys.index:
        assert abs(got.loc[p, "keys"] - exact_keys[p]) <= max(0.05 * exact_keys[p], 0)
        assert abs(got.loc[p, "codes"] - exact_codes[p]) <= 0.05 * exact_codes[p]
        assert got.loc[p, "rows"] == (d.period == p).sum()


def test_approx_p99_rank_error(spark, sf001):
    r = sales.approx_key_multiplicity(spark, sf001).collect()[0]
    d = pd.read_parquet(f"{sf001}/pos_detail.parquet")
    c = d[KEY + ["period"]].astype(object).where(d[KEY + ["period"]].notna(), "\0").value_counts().values
    lo, hi = np.percentile(c, 98.5), np.percentile(c, 99.5)
    assert lo <= r.p99_rows <= hi
    assert r.key_months == len(c) and r.max_rows == c.max() and math.isclose(r.mean_rows, c.mean())


def test_plan_export_parts_matches_greedy(spark, sf001):
    for cap in (1_048_571, 2_000, 700):
        got = agg.plan_parts(spark.read.parquet(f"{sf001}/pos_detail.parquet"), cap).toPandas().sort_values("period")
        counts = got[["period", "rows"]].values.tolist()
        part, used, want = 0, 0, []
        for _, n in counts:
            if part == 0 or used + n > cap:
                part, used = part + 1, n
            else:
                used += n
            want.append(part)
        assert got.part.tolist() == want
        assert got.groupby("part").rows.sum().sum() == sum(n for _, n in counts)


def test_match_category_allowlist_brute_force(spark, sf001):
    from reckon.operators.quality import DONE_CATEGORIES, MERCH_HINT, WANTED_MERCH

    got = sales.match_category_allowlist(spark, sf001).toPandas()
    labels = set(pd.read_parquet(f"{sf001}/pos_detail.parquet").category.dropna())

    def norm(x):
        return "".join(unicodedata.normalize("NFKC", x).split()).lower()

    rows = []
    for w in WANTED_MERCH:
        same = sorted(x for x in labels if norm(x) == norm(w))
        status = "exact" if w in labels else ("near" if same else "missing")
        rows.append((w, "wanted", status, "|".join(same) if same else None))
    listed = {norm(x) for x in WANTED_MERCH + DONE_CATEGORIES}
    rows += [(x, "candidate", "candidate", x) for x in labels if norm(x) not in listed and MERCH_HINT in x]
    want = pd.DataFrame(rows, columns=["label", "kind", "status", "data_labels"])
    assert diff_tables(got, want) == []


def test_profile_columns_brute_force(spark, sf001):
    got = tickets.profile_columns(spark, sf001).toPandas().set_index(["source_file", "column"])
    t = pd.read_parquet(f"{sf001}/tickets.parquet")
    f = t.source_file.iloc[0]
    sub = t[t.source_file == f]
    for col in ["flight_no", "tkt_num", "collected_tax"]:
        s = sub[col]
        row = got.loc[(f, col)]
        assert row["rows"] == len(s)
        if s.dtype == object:
            filled = s.notna() & (s.fillna("").str.strip() != "")
            assert row["filled"] == filled.sum()
        else:
            assert row["numeric"] == s.notna().sum()
            assert math.isclose(row["max"], s.max())
    assert pd.isna(got.loc[(f, "tkt_num"), "top_values"])


def test_infer_wide_layout_known_and_broken(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/sheet_rows.parquet")
    lay = sheets.infer_wide_layout(raw).toPandas()
    assert lay.ok.all()
    periods = agg.month_list()
    qty = lay[lay.measure == "qty_sum"].sort_values("position")
    assert qty.period.tolist() == periods
    # Drop one month column from the net block: blocks no longer list the same months.
    broken = raw.withColumn("cells", F.when(F.col("source_file").startswith("宽表_"),
                                            F.expr("filter(cells, (x, i) -> i != 100)")).otherwise(F.col("cells")))
    assert not sheets.infer_wide_layout(broken).toPandas().ok.any()


def test_stream_resumes_without_double_counting(spark, sf001, scratch):
    d = spark.read.parquet(f"{sf001}/pos_detail.parquet")
    src = f"{scratch}/in"
    parts = d.randomSplit([1.0, 1.0, 1.0], seed=7)
    parts[0].write.mode("overwrite").parquet(f"{src}/a")
    for i, p in enumerate(parts[1:]):
        p.coalesce(1).write.mode("overwrite").parquet(f"{scratch}/stage{i}")
    state = f"{scratch}/state"
    first = stream_control_totals(spark, f"{src}/a", state, files_per_batch=1)
    assert diff_tables(first.toPandas(), agg.control_totals(parts[0]).toPandas()) == []
    # More files arrive; the same state folder resumes and only reads the new ones.
    for i in range(2):
        spark.read.parquet(f"{scratch}/stage{i}").write.mode("append").parquet(f"{src}/a")
    again = stream_control_totals(spark, f"{src}/a", state, files_per_batch=1)
    assert diff_tables(again.toPandas(), agg.control_totals(d).toPandas()) == []


def _reload_actions(spark, out):
    return {r.source_file: r.action for r in spark.read.parquet(f"{out}/report").collect()}


def test_reload_replaces_only_changed_files(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/sheet_rows.parquet")
    files = sorted(r.source_file for r in sheets.workbooks_named(raw, sheets.DETAIL_PREFIX)
                   .select("source_file").distinct().collect())
    out = f"{scratch}/reload"
    reload.reload_detail_files(spark, raw.where(~F.col("source_file").isin(files[-2:])), out)
    assert _reload_actions(spark, out) == dict.fromkeys(files[:-2], "added")
    # One file changes (made-up cell edit), one disappears, two arrive.
    second = (raw.where(F.col("source_file") != files[1])
              .withColumn("cells", F.when((F.col("source_file") == files[0]) & (F.col("row_no") == 5),
                                          F.array_union(F.col("cells"), F.array(F.lit("x"))))
                          .otherwise(F.col("cells"))))
    table = reload.reload_detail_files(spark, second, out)
    assert _reload_actions(spark, out) == dict.fromkeys(files[2:-2], "kept") | {
        files[0]: "replaced", files[1]: "removed", files[-2]: "added", files[-1]: "added"}
    assert diff_tables(table.toPandas(), sheets.ingest_detail(second).toPandas()) == []
    # Running again ingests nothing.
    n = spark.read.parquet(f"{out}/finished").count()
    table = reload.reload_detail_files(spark, second, out)
    assert set(_reload_actions(spark, out).values()) == {"kept"}
    assert spark.read.parquet(f"{out}/finished").count() == n
    assert diff_tables(table.toPandas(), sheets.ingest_detail(second).toPandas()) == []


def test_reload_follows_every_change_of_a_workbook(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/sheet_rows.parquet")
    file = sheets.workbooks_named(raw, sheets.DETAIL_PREFIX).agg(F.min("source_file")).first()[0]
    book = raw.where(F.col("source_file") == file)
    header = sheets.detect_headers(book).where("header_row is not null").agg(F.max("header_row")).first()[0]
    width = F.size("cells")
    # Made-up edits: the last cell moves one place on past a blank one; all header rows go; the workbook returns.
    moved = book.withColumn("cells", F.when((F.col("row_no") > header) & (width > 1), F.concat(
        F.slice("cells", 1, width - 1), F.array(F.lit(None).cast("string")), F.slice("cells", width, 1)))
        .otherwise(F.col("cells")))
    headless = book.where(F.col("row_no") > header)
    for version in (book, moved, headless, book):
        got = reload.reload_detail_files(spark, version, f"{scratch}/reload").toPandas()
        assert diff_tables(got, sheets.ingest_detail(version).toPandas()) == []


def test_reload_ignores_what_a_stopped_run_left(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/sheet_rows.parquet")
    # Output of some workbooks was written, twice over, but never logged as finished.
    partial = (sheets.ingest_detail(raw.where(F.col("source_file").contains("2022")))
               .join(reload.versions(raw), "source_file"))
    partial.unionByName(partial).write.partitionBy("source_file", "version").parquet(f"{scratch}/reload/table")
    table = reload.reload_detail_files(spark, raw, f"{scratch}/reload")
    assert diff_tables(table.toPandas(), sheets.ingest_detail(raw).toPandas()) == []


def test_pivot_refuses_months_without_a_column(spark):
    rows = [("1", "堂食", "c", "p", "n", "2022-01", 1.0, 2.0, 3.0), ("1", "堂食", "c", "p", "n", None, 1.0, 2.0, 3.0)]
    long = spark.createDataFrame(rows, "store_code string, channel string, category string, product_code string, "
                                       "product_name string, period string, qty double, gross double, net double")
    wide_form = agg.pivot_periods(long.where("period is not null"), ["2022-01", "2022-02"]).first()
    assert (wide_form.net_sum_2022_01, wide_form.net_sum_2022_02) == (3.0, None)
    with pytest.raises(Exception, match="no column for period NULL"):
        agg.pivot_periods(long, ["2022-01", "2022-02"]).collect()


def test_sku_delivery_is_blocked_by_stray_channels(spark, sf001, scratch):
    w = spark.read.parquet(f"{sf001}/wide_sheet.parquet")
    try:
        delivery.run_sku_delivery(w, scratch)
        raised = False
    except reconcile.CheckFailed:
        raised = True
    assert raised


def test_monthly_aggregate_job_reconciles(spark, sf001, scratch):
    d = spark.read.parquet(f"{sf001}/pos_detail.parquet")
    m = spark.read.parquet(f"{sf001}/channel_map.parquet")
    _, rep = delivery.run_monthly_aggregate(d, m, f"{scratch}/agg")
    assert all(r["ok"] for r in rep.tables["reconciliation"])
    _, rep = delivery.run_monthly_aggregate(d, m, dedup=True)
    assert all(r["ok"] for r in rep.tables["reconciliation"])


def test_reports_have_every_non_empty_section(spark, sf001):
    got = {r.section for r in reports.key_analysis_report(spark, sf001).select("section").distinct().collect()}
    want = {"key_cardinality", "duplicate_summary", "duplicates_by_period", "key_multiplicity", "grain_by_period",
            "compare_groupings", "long_tail", "retention_curve", "blank_key_impact", "backfill_potential",
            "control_totals"}
    if sales.grain_diagnosis(spark, sf001).count():
        want.add("grain_diagnosis")
    assert got == want


def test_stateful_jobs_equal_batch(spark, sf001):
    assert diff_tables(stateful.stream_control_totals(spark, sf001).toPandas(),
                       sales.control_totals(spark, sf001).toPandas()) == []


def test_run_functions_write_their_outputs(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/sheet_rows.parquet")
    rep = delivery.run_ingest_detail(raw, f"{scratch}/ingest")
    written = sum(r["count"] for r in rep.tables["rows_written"])
    assert written == sheets.ingest_detail(raw).count()
    assert {r["sheet"] for r in rep.tables["skipped_sheets"]} == {"说明"}

    t = spark.read.parquet(f"{sf001}/tickets.parquet")
    h = spark.read.parquet(f"{sf001}/ticket_headers.parquet")
    a = spark.read.parquet(f"{sf001}/header_aliases.parquet")
    delivery.run_conform_tickets(t, h, a, f"{scratch}/tickets")
    assert spark.read.parquet(f"{scratch}/tickets").count() == t.count()

    d = spark.read.parquet(f"{sf001}/pos_detail.parquet")
    rep = delivery.run_name_review(d, f"{scratch}/names")
    queue = spark.read.parquet(f"{scratch}/names/review_queue")
    assert queue.where(F.col("status") == "normal").count() == 0
    assert queue.count() == sum(r["codes"] for r in rep.tables["status_totals"] if r["status"] != "normal")

    issues = spark.read.parquet(f"{sf001}/dup_issues.parquet")
    delivery.run_issue_list(issues, f"{scratch}/issues")
    assert spark.read.parquet(f"{scratch}/issues/issues").count() == issues.count()

    details = spark.read.parquet(f"{sf001}/dup_details.parquet")
    n = delivery.run_sample_groups(details, f"{scratch}/restricted/sample")
    assert n == tickets.sample_groups(spark, sf001).count()


def test_ingest_wide_matches_raw_cells(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/sheet_rows.parquet")
    got = sheets.ingest_wide(raw).toPandas()
    rows = pd.read_parquet(f"{sf001}/sheet_rows.parquet")
    rows = rows[rows.source_file.str.startswith("宽表_")]
    data = [list(c) for r, c in zip(rows.row_no, rows.cells) if r > 3]
    data = [c for c in data if any((x or "").strip() for x in c[:5])]
    assert len(got) == len(data)

    def num(x):
        try:
            return float(x.replace(",", ""))
        except (AttributeError, ValueError):
            return 0.0

    want_total = sum(num(x) for c in data for x in c[5:])
    measure_cols = [c for c in got.columns if c.split("_sum_")[0] in ("qty", "gross", "net")]
    assert abs(got[measure_cols].fillna(0).to_numpy().sum() - want_total) < 1e-6
    assert len(measure_cols) == 126


def test_export_bounded_parts_sorted_with_bom(spark, sf001, scratch):
    import glob
    import os

    from reckon.sources.sinks import BOM, export_bounded

    w = spark.read.parquet(f"{sf001}/wide_sheet.parquet")
    sku = wide.build_sku_monthly(w)
    plan = export_bounded(sku, ["period", "store_code", "category", "product_name"], f"{scratch}/out", cap=500)
    plan = plan.toPandas()
    # A part holds at most 500 rows unless it is a single month larger than that.
    assert all(r.rows <= 500 or "~" not in r.label for r in plan.itertuples())
    files = sorted(glob.glob(f"{scratch}/out/label=*/*.csv"))
    assert len({os.path.dirname(f) for f in files}) == len(plan)
    total = 0
    for f in files:
        with open(f, encoding="utf-8") as fh:
            text = fh.read()
        assert text.startswith(BOM)
        body = [line.split(",")[:4] for line in text.splitlines()[1:]]
        assert body == sorted(body)
        total += len(body)
    assert total == sku.count()


def test_reload_costs_two_scans_and_a_stop_costs_one_step(spark, scratch, monkeypatch):
    header = [h for h, _ in sheets.DETAIL_HEADERS]
    row = ["2024-01"] + ["x"] * 10 + ["1", "2", "3", "4"]
    rows = [(f"{sheets.DETAIL_PREFIX}{i:03d}.xlsx", "S", r, c) for i in range(60) for r, c in ((1, header), (2, row))]
    raw = spark.createDataFrame(rows, "source_file string, sheet string, row_no long, cells array<string>")
    calls = []

    def stops(changed):
        calls.append(changed)
        if len(calls) == 5:
            raise RuntimeError("stopped")
        return sheets.ingest_detail(changed)
    monkeypatch.setattr(reload, "ingest_detail", stops)
    monkeypatch.setattr(reload, "FILES_PER_STEP", 6)
    with pytest.raises(RuntimeError, match="stopped"):
        reload.reload_detail_files(spark, raw, scratch)
    done = spark.read.parquet(f"{scratch}/finished").count()
    assert 0 < done < 60
    monkeypatch.undo()
    got = reload.reload_detail_files(spark, raw, scratch)
    assert diff_tables(got.toPandas(), sheets.ingest_detail(raw).toPandas()) == []
    log = spark.read.parquet(f"{scratch}/finished")
    assert log.count() == log.distinct().count() == 60
