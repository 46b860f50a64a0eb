"""Ticket-tax audit and detector-output jobs over the stored ticket tables.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.operators import departures, detector, headers as hdr, tickets as tk
from reckon.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tickets")


def _h(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticket_headers")


def _a(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "header_aliases")


# ---------------------------------------------------------------- headers

def merge_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return hdr.merge_aliases(_a(spark, data_dir))


def audit_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return hdr.audit_aliases(_h(spark, data_dir), _a(spark, data_dir))


def intake_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return hdr.intake_schema(_h(spark, data_dir), _a(spark, data_dir))


def amount_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.amount_fill(_t(spark, data_dir), _h(spark, data_dir), _a(spark, data_dir))


def conform_ticket_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.conform(_t(spark, data_dir), _h(spark, data_dir), _a(spark, data_dir))


def month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.month_coverage(_t(spark, data_dir), _h(spark, data_dir), _a(spark, data_dir))


def split_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.split_population(_t(spark, data_dir), _h(spark, data_dir), _a(spark, data_dir))


def key_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.key_ambiguity(_t(spark, data_dir), _h(spark, data_dir), _a(spark, data_dir))


def gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.gap_histogram(_t(spark, data_dir), _h(spark, data_dir), _a(spark, data_dir))


# ------------------------------------------------------------- row rules

def normalize_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.normalize_days(_t(spark, data_dir))


def normalize_ticket_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.normalize_ticket_ids(_t(spark, data_dir))


def assign_tax_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.assign_tax_bands(_t(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.profile_columns(_t(spark, data_dir))


# ----------------------------------------------------------------- tax

def band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.band_profile(_t(spark, data_dir))


def payment_discrepancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.payment_discrepancy(_t(spark, data_dir))


def outlier_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.outlier_ratios(_t(spark, data_dir))


def rate_hint_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.rate_hint_matches(_t(spark, data_dir))


def outlier_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.outlier_context(_t(spark, data_dir))


# ------------------------------------------------------------ id formats

def id_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.id_format_profile(_t(spark, data_dir))


def check_digit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.check_digit_rates(_t(spark, data_dir))


def padding_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.padding_evidence(_t(spark, data_dir))


def format_match_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.format_match_loss(_t(spark, data_dir))


# ------------------------------------------------------------- structure

def classify_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.classify_groups(_t(spark, data_dir))


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.source_overlap(_t(spark, data_dir))


def classify_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.classify_overlap(_t(spark, data_dir))


def route_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.route_overlap(_t(spark, data_dir))


# -------------------------------------------------------------- detector

def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.reconcile_row_counts(_t(spark, data_dir), read_table(spark, data_dir, "dup_summary"))


def issue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return detector.issue_summary(read_table(spark, data_dir, "dup_issues"))


def rate_range_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return detector.rate_range_summary(read_table(spark, data_dir, "rate_ranges"))


def adjustment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return detector.adjustment_summary(read_table(spark, data_dir, "dup_details"))


def group_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    return detector.group_provenance(read_table(spark, data_dir, "dup_details"))


def flagged_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return detector.flagged_by_month(_t(spark, data_dir), read_table(spark, data_dir, "dup_details"))


def sample_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return detector.sample_groups(read_table(spark, data_dir, "dup_details"))


# ------------------------------------------------------- job side reports

def header_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket-file headers that rename to the same column as another header of the file."""
    r = hdr.renamed_headers(hdr.readable(_h(spark, data_dir)), _a(spark, data_dir))
    counts = r.groupBy("source_file", "renamed").agg(F.count(F.lit(1)).alias("n"),
                                                     F.array_sort(F.collect_list("header")).alias("headers"))
    return counts.where(F.col("n") > 1).select("source_file", "renamed", "n",
                                               F.array_join("headers", "|").alias("headers"))


def carrier_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier shares of off-width ticket ids against all rows."""
    return tk.carrier_mix(_t(spark, data_dir))


def common_due_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five commonest due amounts among collected-tax outliers."""
    return tk.common_due_amounts(_t(spark, data_dir))


def files_without_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket files whose header row has no ticket-stock column."""
    r = hdr.renamed_headers(hdr.readable(_h(spark, data_dir)), _a(spark, data_dir))
    has = r.groupBy("source_file").agg(F.bool_or(F.upper(F.col("renamed")) == "TKT STK").alias("has_stock"))
    return has.where(~F.col("has_stock")).select("source_file")


# ------------------------------------------------------------- departures

def list_repeated_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures recorded more than once and whether the detector proposes to adjust them."""
    return departures.list_repeated_departures(_t(spark, data_dir), read_table(spark, data_dir, "dup_details"))


def score_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detector's claimed overcharge by what the ticket extracts show."""
    return departures.score_detector(read_table(spark, data_dir, "dup_details"), _t(spark, data_dir))


def classify_file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of ticket files that share tickets."""
    return departures.classify_file_overlap(_t(spark, data_dir))


def exempt_transit_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax collected on same-day transits per file and currency."""
    return departures.exempt_transit_tax(_t(spark, data_dir), _h(spark, data_dir), _a(spark, data_dir))


def reconcile_folder_taxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the source systems agree on the tax of the departures they share."""
    return departures.reconcile_folder_taxes(departures.compare_folder_taxes(_t(spark, data_dir)))


def explain_tax_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the tax collected above what was due the detector's duplicates explain."""
    return departures.explain_tax_excess(_t(spark, data_dir), read_table(spark, data_dir, "dup_details"))
