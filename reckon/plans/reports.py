"""One-report jobs: several analyses of one subject gathered into a single table.

A report has one row per result row of each section: (section, record),
where ``record`` is the section's row as JSON.  Sections are independent
jobs; each reads only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.plans import ingest as ingest_jobs
from reckon.plans import sales, tickets


def gather(sections: dict[str, DataFrame]) -> DataFrame:
    """Union of sections as (section, record), ``record`` being the section's row as JSON."""
    out = None
    for name, df in sections.items():
        rec = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
        part = df.select(F.lit(name).alias("section"), rec.alias("record"))
        out = part if out is None else out.unionByName(part)
    return out


def key_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cardinality, duplicates, grain, groupings, long tail, blank keys, backfill and control totals."""
    return gather({
        "key_cardinality": sales.key_cardinality(spark, data_dir).where(F.col("scope") == "overall"),
        "duplicate_summary": sales.duplicate_summary(spark, data_dir),
        "duplicates_by_period": sales.duplicates_by_period(spark, data_dir),
        "key_multiplicity": sales.key_multiplicity(spark, data_dir),
        "grain_by_period": sales.grain_by_period(spark, data_dir),
        "grain_diagnosis": sales.grain_diagnosis(spark, data_dir),
        "compare_groupings": sales.compare_groupings(spark, data_dir),
        "long_tail": sales.long_tail(spark, data_dir),
        "retention_curve": sales.retention_curve(spark, data_dir),
        "blank_key_impact": sales.blank_key_impact(spark, data_dir),
        "backfill_potential": sales.backfill_potential(spark, data_dir),
        "control_totals": sales.control_totals(spark, data_dir),
    })


def category_review_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow-list, code gaps, inventory, long summary, capacity, expected months, sanity and top names."""
    return gather({
        "match_category_allowlist": sales.match_category_allowlist(spark, data_dir),
        "category_code_gaps": sales.category_code_gaps(spark, data_dir),
        "category_inventory": sales.category_inventory(spark, data_dir),
        "long_summary": sales.long_summary(spark, data_dir),
        "capacity_report": sales.capacity_report(spark, data_dir),
        "expected_periods": sales.expected_periods(spark, data_dir).where(F.col("status") != "ok"),
        "measure_sanity": sales.measure_sanity(spark, data_dir),
        "top_names_per_category": sales.top_names_per_category(spark, data_dir),
        "collapse_impact": sales.collapse_impact(spark, data_dir),
    })


def name_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage, stability, variant leaders, junk, agreement, recovery and the review queue by status."""
    review = sales.name_review_queue(spark, data_dir)
    queue = review.where(F.col("status") != "normal")
    by_status = review.groupBy("status").agg(F.count(F.lit(1)).alias("codes"), F.sum("net").alias("net"))
    return gather({
        "name_coverage": sales.name_coverage(spark, data_dir),
        "name_stability": sales.name_stability(spark, data_dir),
        "variant_leaders": sales.variant_leaders(spark, data_dir),
        "junk_report": sales.junk_report(spark, data_dir),
        "column_agreement": sales.column_agreement(spark, data_dir),
        "name_recovery": sales.name_recovery(spark, data_dir),
        "status_totals": by_status,
        "review_queue": queue,
        "name_history": sales.name_history(spark, data_dir).join(queue.select("product_code"), "product_code",
                                                                 "left_semi"),
    })


def ticket_dig_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id formats, check digits, multi-row ticket sets, day gaps, folder overlaps and route matches."""
    return gather({
        "id_format_profile": tickets.id_format_profile(spark, data_dir),
        "check_digit_rates": tickets.check_digit_rates(spark, data_dir),
        "padding_evidence": tickets.padding_evidence(spark, data_dir),
        "format_match_loss": tickets.format_match_loss(spark, data_dir),
        "classify_groups": tickets.classify_groups(spark, data_dir),
        "key_ambiguity": tickets.key_ambiguity(spark, data_dir),
        "split_population": tickets.split_population(spark, data_dir),
        "gap_histogram": tickets.gap_histogram(spark, data_dir),
        "source_overlap": tickets.source_overlap(spark, data_dir),
        "classify_overlap": tickets.classify_overlap(spark, data_dir),
        "route_overlap": tickets.route_overlap(spark, data_dir),
    })


def audit_detector_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues, rate bands, decisions, group provenance, flagged months and row-count reconciliation."""
    return gather({
        "issue_summary": tickets.issue_summary(spark, data_dir),
        "rate_range_summary": tickets.rate_range_summary(spark, data_dir),
        "adjustment_summary": tickets.adjustment_summary(spark, data_dir),
        "group_provenance": tickets.group_provenance(spark, data_dir),
        "flagged_by_month": tickets.flagged_by_month(spark, data_dir),
        "reconcile_row_counts": tickets.reconcile_row_counts(spark, data_dir),
        "source_catalog": ingest_jobs.source_catalog(spark, data_dir).where("excluded"),
    })
