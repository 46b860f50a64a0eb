"""Sales jobs over the stored detail (``pos_detail``), channel map and wide table.

Each function takes ``(spark, data_dir)``, reads only the tables it needs and
returns a lazy DataFrame.  Jobs with side outputs (reports, written tables)
have a ``run_*`` companion that performs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reckon.operators import aggregate as agg
from reckon.operators import keys, names, quality, stores, wide
from reckon.operators.mapping import apply_channel_map as _apply_map
from reckon.operators.mapping import load_mapping, mapping_coverage as _coverage
from reckon.sources.tables import read_table


def _detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pos_detail")


def _channel_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_mapping(read_table(spark, data_dir, "channel_map"))


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wide_sheet")


# ------------------------------------------------------------- aggregate

def build_monthly_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly aggregate per product key with mapped channels and resolved names."""
    return agg.aggregate_periods(_detail(spark, data_dir), _channel_map(spark, data_dir))


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and measure totals of the monthly aggregate against its input detail."""
    from reckon.operators.reconcile import reconcile_totals as rec
    d = _detail(spark, data_dir)
    return rec(d, agg.aggregate_periods(d, _channel_map(spark, data_dir)))


def export_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact of the star schema (dimensions come from ``run_star_schema``)."""
    return agg.fact_sales(build_monthly_aggregate(spark, data_dir))


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control totals per month with blank and unparsed buckets and a total."""
    return agg.control_totals(_detail(spark, data_dir))


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension of observed months."""
    return agg.date_dimension(_detail(spark, data_dir))


def dedup_exact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct detail rows ignoring the source file."""
    return agg.dedup_exact(_detail(spark, data_dir))


def plan_export_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export parts of whole consecutive months under the row cap."""
    return agg.plan_parts(_detail(spark, data_dir))


def latest_store_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store dimension: latest name, city and company per store code."""
    return names.latest_attributes(_detail(spark, data_dir))


# --------------------------------------------------------------- mapping

def load_channel_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean one-to-one channel map with conflicts exposed."""
    return _channel_map(spark, data_dir)


def apply_channel_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped channel, rows and net per raw channel value."""
    return _apply_map(_detail(spark, data_dir), _channel_map(spark, data_dir))


def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and net per map target and per unmapped value."""
    return _coverage(_detail(spark, data_dir), _channel_map(spark, data_dir))


# ----------------------------------------------------------------- names

def resolve_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One chosen name per product code with its source and month."""
    return names.resolve_names(_detail(spark, data_dir))


def name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.name_history(_detail(spark, data_dir))


def name_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.name_coverage(_detail(spark, data_dir))


def name_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.name_stability(_detail(spark, data_dir))


def variant_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.variant_leaders(_detail(spark, data_dir))


def junk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.junk_report(_detail(spark, data_dir))


def column_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.column_agreement(_detail(spark, data_dir))


def name_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.name_review(_detail(spark, data_dir))


def name_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.name_recovery(_detail(spark, data_dir), read_table(spark, data_dir, "product_master"))


def flag_junk_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.flag_junk_names(_detail(spark, data_dir))


# ------------------------------------------------------------------ keys

def key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.key_cardinality(_detail(spark, data_dir))


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.approx_key_cardinality(_detail(spark, data_dir))


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.duplicate_summary(_detail(spark, data_dir))


def duplicates_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.duplicates_by_period(_detail(spark, data_dir))


def key_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.key_multiplicity(_detail(spark, data_dir))


def approx_key_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.approx_key_multiplicity(_detail(spark, data_dir))


def grain_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.grain_by_period(_detail(spark, data_dir))


def grain_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.grain_diagnosis(_detail(spark, data_dir))


def compare_groupings(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.compare_groupings(_detail(spark, data_dir), _channel_map(spark, data_dir))


def long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.long_tail(_detail(spark, data_dir))


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.retention_curve(_detail(spark, data_dir))


def blank_key_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.blank_key_impact(_detail(spark, data_dir))


def backfill_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.backfill_potential(_detail(spark, data_dir))


def attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.attribute_drift(_detail(spark, data_dir))


def check_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.check_dependency(_detail(spark, data_dir))


# --------------------------------------------------------------- quality

def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_text(_detail(spark, data_dir))


def normalize_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.normalize_months(_detail(spark, data_dir))


def source_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.source_quality(_detail(spark, data_dir))


def expected_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.expected_periods(_detail(spark, data_dir))


def period_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.period_overlap(_detail(spark, data_dir))


def measure_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.measure_sanity(_detail(spark, data_dir))


def check_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_identity(_detail(spark, data_dir))


def match_category_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.match_allowlist(_detail(spark, data_dir))


def category_code_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.category_code_gaps(_detail(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top values of the sales channel, tax currency, ticket stock and carrier."""
    t = read_table(spark, data_dir, "tickets")
    parts = [quality.value_counts(_detail(spark, data_dir), "channel", "pos_detail.channel")]
    parts += [quality.value_counts(t, c, f"tickets.{c}") for c in ("collect_ccy", "tkt_stk", "flight_carrier")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ wide table

def unpivot_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.unpivot_periods(_wide(spark, data_dir))


def build_sku_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide.build_sku_monthly(_wide(spark, data_dir))


def check_additivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide.check_additivity(build_sku_monthly(spark, data_dir))


def reconcile_wide_long(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wide(spark, data_dir)
    return wide.reconcile_wide_long(w, wide.build_sku_monthly(w))


def check_channel_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide.check_channel_domain(_wide(spark, data_dir))


def category_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide.category_inventory(_wide(spark, data_dir))


def long_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide.long_summary(_wide(spark, data_dir))


def capacity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide.capacity_report(_wide(spark, data_dir))


def top_names_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide.top_names_per_category(_wide(spark, data_dir))


def collapse_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide.collapse_impact(_wide(spark, data_dir))


# ------------------------------------------------------- job side reports

def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product codes whose aggregate rows disagree on name or category (NULL as empty text)."""
    return agg.dimension_conflicts(build_monthly_aggregate(spark, data_dir))


def dedup_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and measures that removing exact repeats would take away."""
    return agg.dedup_removed(_detail(spark, data_dir))


def name_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and net per naming status of the review queue."""
    return names.status_totals(names.name_review(_detail(spark, data_dir)))


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension of the star schema: one row per code with its name and category."""
    return agg.product_dimension(build_monthly_aggregate(spark, data_dir))


def sku_delivery_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part plan of the beverage SKU-month delivery: whole consecutive months, at most the row cap per part."""
    return agg.plan_parts(wide.build_sku_monthly(_wide(spark, data_dir)))


def rebuild_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide table pivoted back from its long form: one row per product key, measure × month columns."""
    w = _wide(spark, data_dir)
    periods = agg.wide_periods(w)
    return agg.pivot_periods(agg.unpivot_periods(w, periods), periods, rows=w.count() * len(periods))


# ------------------------------------------------------------- comparisons

def find_resent_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of sales workbooks that hold the same rows."""
    return stores.find_resent_workbooks(_detail(spark, data_dir))


def same_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net against a year earlier per city, over the stores open in both months."""
    return stores.same_store_growth(_detail(spark, data_dir))


def name_variant_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product codes with more than four names in either name column."""
    return stores.name_variant_review(_detail(spark, data_dir))


def channel_split_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing rows and totals of the channel columns of the SKU-month delivery."""
    return stores.channel_split_totals(build_sku_monthly(spark, data_dir))


def store_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per store and period in which its name, city and company stayed the same."""
    return stores.store_history(_detail(spark, data_dir))
