"""End-to-end delivery jobs with their checks, and the checks run on a delivered output.

``run_*`` functions perform side effects (reports, writes) and raise
``CheckFailed`` instead of writing a result that does not reconcile.  The
``(spark, data_dir)`` jobs return the check rows.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.functions.text import strip
from reckon.operators import aggregate as agg
from reckon.operators import names, reconcile, verify, wide
from reckon.operators.frames import attach_totals
from reckon.operators.mapping import load_mapping, mapping_coverage
from reckon.session import checkpoint_root
from reckon.sources import sheets
from reckon.sources.sinks import export_csv, number_rows, with_parts, write_parts, write_table
from reckon.sources.tables import read_table

SKU_KEYS = ["period", "store_code", "category", "product_name"]


@dataclass
class JobReport:
    """Small report tables of a run, collected for printing or logging."""
    tables: dict[str, list] = field(default_factory=dict)

    def add(self, name: str, df: DataFrame) -> None:
        self.tables[name] = [r.asDict() for r in df.collect()]


def run_monthly_aggregate(detail: DataFrame, channel_map: DataFrame, out_path: str | None = None,
                          dedup: bool = False) -> tuple[DataFrame, JobReport]:
    """Aggregate, report mapping and naming, reconcile, then write."""
    report = JobReport()
    mapping = load_mapping(channel_map)
    report.add("ambiguous_map_entries", mapping.where(F.col("status") == "conflict"))
    report.add("unmapped_channels", mapping_coverage(detail, mapping).where(F.col("level") == "value"))
    report.add("name_sources", names.resolve_names(detail).groupBy("source").count())
    result = agg.aggregate_periods(detail, mapping, dedup=dedup)
    baseline = agg.dedup_exact(detail) if dedup else detail
    check = reconcile.reconcile_totals(baseline, result)
    report.add("reconciliation", check)
    reconcile.require(check, "monthly aggregate totals")
    if out_path:
        write_table(result, out_path)
    return result, report


def run_star_schema(detail: DataFrame, channel_map: DataFrame, out_dir: str) -> JobReport:
    """Fact and dimensions of the monthly aggregate; refuses ambiguous product dimensions."""
    aggregate, report = run_monthly_aggregate(detail, channel_map)
    conflicts = agg.dimension_conflicts(aggregate)
    if conflicts.limit(1).count():
        report.add("dimension_conflicts", conflicts.limit(50))
        raise reconcile.CheckFailed("product dimension: a code has several names or categories")
    fact = agg.fact_sales(aggregate)
    check = reconcile.reconcile_totals(aggregate.withColumn("detail_rows", F.lit(1)),
                                       fact.withColumn("detail_rows", F.lit(1)))
    reconcile.require(check.where(F.col("measure") != "rows"), "fact totals")
    write_table(fact, f"{out_dir}/fact_sales")
    write_table(agg.product_dimension(aggregate).drop("ambiguous"), f"{out_dir}/dim_product")
    write_table(names.latest_attributes(detail), f"{out_dir}/dim_store")
    write_table(agg.date_dimension(detail), f"{out_dir}/dim_date")
    return report


def _stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, so that what follows does not compute it again."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _new_output(spark: SparkSession, job: str) -> str:
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def _in_calendar(months: list[str]) -> Column:
    return F.coalesce(F.col("period").isin(months), F.lit(False))


def run_wide_table(detail: DataFrame, channel_map: DataFrame, out_path: str, months: list[str] | None = None) -> None:
    """Write the monthly aggregate in its wide layout: one row per product key, a column per measure and month.

    Rows without a month, or with one outside ``months``, stop the job; ``run_wide_delivery`` sets them aside.
    """
    aggregate = agg.aggregate_periods(detail, load_mapping(channel_map))
    write_table(agg.pivot_periods(aggregate, months or agg.month_list(), rows=detail.count()), out_path)


def run_wide_delivery(detail: DataFrame, channel_map: DataFrame, out_dir: str, months: list[str] | None = None) -> DataFrame:
    """The monthly aggregate in its wide layout: one row per product key, a column per measure and month.

    ``<out_dir>/wide`` gets the table.  Rows without a month, or with one
    outside ``months``, have no column to go to; they are written to
    ``<out_dir>/refused``.
    """
    months = months or agg.month_list()
    aggregate = _stored(agg.aggregate_periods(detail, load_mapping(channel_map)), f"{out_dir}/aggregate")
    write_table(aggregate.where(~_in_calendar(months)), f"{out_dir}/refused")
    inside = aggregate.where(_in_calendar(months))
    return _stored(agg.pivot_periods(inside, months, rows=aggregate.count()), f"{out_dir}/wide")


def build_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide delivery table built from the sales detail; rows without a month go to an output of their own."""
    return run_wide_delivery(read_table(spark, data_dir, "pos_detail"), read_table(spark, data_dir, "channel_map"),
                             _new_output(spark, "wide_table"))


def run_merchandise_delivery(wide_table: DataFrame, out_dir: str, scope: list[str] = agg.MERCHANDISE_CATEGORIES,
                             cap: int = agg.PART_ROW_CAP) -> DataFrame:
    """Merchandise per month, store, category and name, in sorted files of whole months that fit a worksheet.

    ``<out_dir>/files`` gets one CSV file per part, named by its months.  The
    job fails if the scope is empty, if a month's sums differ from the wide
    table, or if the files hold another number of rows than were built.
    Returns every row with its part and its place there.
    """
    sku = agg.split_rollup(agg.unpivot_periods(wide_table.where(F.col("category").isin(scope))), None, None)
    sku = _stored(sku, f"{out_dir}/rows")
    if sku.isEmpty():
        raise reconcile.CheckFailed("the scope leaves no rows")
    reconcile.require(wide.reconcile_wide_long(wide_table, sku, scope), "wide against delivery per month")
    numbered = number_rows(with_parts(sku, cap=cap), "part", SKU_KEYS, f"{out_dir}/sorted")
    write_parts(numbered, f"{out_dir}/files")
    files = wide_table.sparkSession.read.option("header", True).option("multiLine", True).csv(f"{out_dir}/files/*.csv")
    if (written := files.count()) != (built := sku.count()):
        raise reconcile.CheckFailed(f"{written} rows written, {built} built")
    return numbered.select("part", "label", "row_no", *SKU_KEYS, *agg.MEASURES)


def deliver_merchandise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the merchandise delivery from the wide table."""
    return run_merchandise_delivery(read_table(spark, data_dir, "wide_sheet"), _new_output(spark, "merchandise"))


def run_workbook_delivery(raw: DataFrame, channel_map: DataFrame, out_dir: str, scope: list[str] = agg.BEVERAGE_CATEGORIES,
                          months: list[str] | None = None) -> tuple[DataFrame, JobReport]:
    """From raw workbook rows to the SKU-month delivery, with totals reconciled at every stage.

    ``out_dir`` gets the typed ``detail``, the monthly ``aggregate``, the ``delivery`` and
    the ``refused`` rows, which are in scope but have no month of the calendar.
    """
    report = JobReport()
    report.add("skipped_sheets", sheets.skipped_sheets(raw))
    report.add("headers", sheets.unmapped_headers(raw))
    detail = _stored(sheets.ingest_detail(raw), f"{out_dir}/detail")
    mapping = load_mapping(channel_map)
    report.add("unmapped_channels", mapping_coverage(detail, mapping).where(F.col("level") == "value"))
    report.add("name_sources", names.resolve_names(detail).groupBy("source").count())
    aggregate = _stored(agg.aggregate_periods(detail, mapping), f"{out_dir}/aggregate")
    reconcile.require(reconcile.reconcile_totals(detail, aggregate), "detail against monthly aggregate")
    in_scope = aggregate.where(F.col("category").isin(scope))
    inside = _in_calendar(months or agg.month_list())
    refused = _stored(in_scope.where(~inside), f"{out_dir}/refused")
    delivery = _stored(agg.split_rollup(in_scope.where(inside), None, ("dine_in", "delivery")), f"{out_dir}/delivery")
    if delivery.isEmpty():
        raise reconcile.CheckFailed("the scope leaves no rows")
    out = delivery.select(*agg.MEASURES).unionByName(refused.select(*agg.MEASURES)).withColumn("detail_rows", F.lit(1))
    check = reconcile.reconcile_totals(detail.where(F.col("category").isin(scope)), out)
    reconcile.require(check.where(F.col("measure") != "rows"), "detail in scope against delivered and refused rows")
    return delivery, report


def deliver_from_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The beverage delivery made from the raw detail workbooks in one run."""
    return run_workbook_delivery(read_table(spark, data_dir, "sheet_rows"), read_table(spark, data_dir, "channel_map"),
                                 _new_output(spark, "workbook_delivery"))[0]


def write_sku_delivery(sku: DataFrame, out_dir: str) -> None:
    """Sorted Parquet, plus a sorted BOM CSV split into parts of whole months."""
    write_table(sku.orderBy(*[F.coalesce(strip(k), F.lit("")) for k in SKU_KEYS]), f"{out_dir}/sku_month")
    export_csv(with_parts(sku).drop("label"), SKU_KEYS, f"{out_dir}/sku_month_csv", part_col="part")


def stored_delivery(spark: SparkSession, out_dir: str) -> DataFrame:
    """A written delivery with the place of every row: its files in order, and its row in the file."""
    return spark.read.parquet(f"{out_dir}/sku_month").select(
        "*", F.lit("sku_month").alias("delivery_file"), F.col("_metadata.file_name").alias("sheet_no"),
        F.col("_metadata.row_index").alias("row_no"))


def run_sku_delivery(wide_table: DataFrame, out_dir: str, scope: list[str] = agg.BEVERAGE_CATEGORIES) -> JobReport:
    """Check channels, build, reconcile, write the delivery, then verify what was written."""
    report = JobReport()
    in_scope = wide_table.where(F.col("category").isin(scope))
    domain = wide.check_channel_domain(in_scope)
    report.add("channels", domain)
    reconcile.require(domain, "in-scope channels")
    sku = agg.split_rollup(agg.unpivot_periods(wide_table), scope)
    if sku.isEmpty():
        raise reconcile.CheckFailed("the scope leaves no rows")
    reconcile.require(wide.reconcile_wide_long(wide_table, sku, scope), "wide against SKU-month per month")
    bad = wide.check_additivity(sku)
    report.add("additivity_examples", bad.limit(5))
    if report.tables["additivity_examples"]:
        raise reconcile.CheckFailed(f"channel columns do not add up to totals in {bad.count()} row(s)")
    write_sku_delivery(sku, out_dir)
    checks = run_delivery_checks(stored_delivery(wide_table.sparkSession, out_dir), wide_table, f"{out_dir}/checks", scope)
    report.tables |= checks.tables
    return report


def run_delivery_checks(delivered: DataFrame, wide_table: DataFrame, out_dir: str,
                        scope: list[str] = agg.BEVERAGE_CATEGORIES) -> JobReport:
    """Release gate of a delivery: write its control totals and every sum that differs; raise unless the verdict is ok."""
    report = JobReport()
    write_table(verify.monthly_totals(delivered), f"{out_dir}/monthly_totals")
    write_table(verify.compare_totals(delivered, wide_table, scope).where("differs"), f"{out_dir}/differences")
    report.add("delivery_checks", verify.verify_delivery(delivered, wide_table, scope))
    failed = [f"{r['check']} ({r['failures']})" for r in report.tables["delivery_checks"] if r["blocking"] and not r["ok"]]
    if failed:
        raise reconcile.CheckFailed(f"delivery must not be sent: {', '.join(failed)}")
    return report


def verify_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the wide table's beverages, read the files back and compare every month, measure and channel.

    Each row has both sums and the verdict on the whole delivery.
    """
    w = read_table(spark, data_dir, "wide_sheet")
    out = f"{checkpoint_root(spark)}/sku_delivery/{uuid.uuid4().hex}"
    write_sku_delivery(wide.build_sku_monthly(w), out)
    delivered = stored_delivery(spark, out)
    verdict = verify.verify_delivery(delivered, w).where(F.col("check") == "verdict").select(F.col("ok").alias("delivery_ok"))
    return attach_totals(verify.compare_totals(delivered, w), verdict).withColumns(
        {s: F.col(s).cast("double") for s in ("source", "delivered")})


def verify_delivery_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every check of the delivered SKU-month workbooks against the wide table, and the verdict."""
    return verify.verify_delivery(read_table(spark, data_dir, "sku_delivery"), read_table(spark, data_dir, "wide_sheet")).select(
        "check", "blocking", "failures", "ok", "qty", "gross", "net")


def check_order_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the delivered workbooks whose key repeats or precedes that of the row stored before them."""
    return verify.order_problems(read_table(spark, data_dir, "sku_delivery"))


def run_ingest_detail(raw: DataFrame, out_dir: str) -> JobReport:
    """Typed detail written as one replaceable output per source file, with the ingest reports."""
    report = JobReport()
    report.add("headers", sheets.detect_headers(raw))
    report.add("skipped_sheets", sheets.skipped_sheets(raw))
    report.add("unmapped_headers", sheets.unmapped_headers(raw))
    typed = sheets.ingest_detail(raw)
    write_table(typed, f"{out_dir}/detail", partition_by=["source_file"])
    written = raw.sparkSession.read.parquet(f"{out_dir}/detail")
    report.add("rows_written", written.groupBy("source_file").count().orderBy("source_file"))
    return report


def run_conform_tickets(tickets: DataFrame, headers: DataFrame, aliases: DataFrame, out_path: str) -> JobReport:
    """Conformed ticket table, written, with headers that collide after renaming reported."""
    from reckon.operators import headers as hdr
    from reckon.operators import tickets as tk

    report = JobReport()
    renamed = hdr.renamed_headers(hdr.readable(headers), aliases)
    report.add("header_collisions", renamed.groupBy("source_file", "renamed").count().where(F.col("count") > 1))
    write_table(tk.conform(tickets, headers, aliases), out_path)
    return report


def run_name_review(detail: DataFrame, out_dir: str) -> JobReport:
    """Review queue (non-normal codes by net descending) written as Parquet and CSV; totals per status."""
    report = JobReport()
    review = names.name_review(detail)
    queue = names.review_queue(review)
    write_table(queue, f"{out_dir}/review_queue")
    export_csv(queue, [F.desc("net"), F.asc("product_code")], f"{out_dir}/review_queue_csv")
    report.add("status_totals", names.status_totals(review))
    return report


def run_issue_list(issues: DataFrame, out_dir: str) -> JobReport:
    """The detector's full validation log, sorted, and the count per issue type."""
    from reckon.operators import detector

    report = JobReport()
    report.add("issue_summary", detector.issue_summary(issues))
    write_table(detector.issue_list(issues), f"{out_dir}/issues")
    return report


def run_sample_groups(details: DataFrame, restricted_dir: str) -> int:
    """Write the review sample to its own output folder (it holds ticket numbers); returns rows written."""
    from reckon.operators import detector

    write_table(detector.sample_groups(details), restricted_dir)
    return details.sparkSession.read.parquet(restricted_dir).count()
