"""Ingest jobs over the raw workbook-row table (``sheet_rows``).

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame,
except ``reload_detail_files``, which writes its output incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reckon.sources import folders, sheets
from reckon.sources.tables import read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_rows")


def source_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.source_catalog(_raw(spark, data_dir), read_table(spark, data_dir, "ticket_headers"))


def detect_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.detect_headers(_raw(spark, data_dir))


def match_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.match_headers(_raw(spark, data_dir))


def ingest_detail_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.ingest_detail(_raw(spark, data_dir))


def normalize_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.normalize_amounts(_raw(spark, data_dir))


def infer_wide_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.infer_wide_layout(_raw(spark, data_dir))


def extract_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.extract_master(_raw(spark, data_dir))


def blank_row_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.blank_row_layout(_raw(spark, data_dir))


def unmapped_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per detail sheet with a header: expected headers missing and header cells left unmapped."""
    return sheets.unmapped_headers(_raw(spark, data_dir))


def skipped_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail sheets without a header row, with a preview of their first rows."""
    return sheets.skipped_sheets(_raw(spark, data_dir))


def ingest_wide_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed wide table read from the wide workbooks whose layout is recognised."""
    return sheets.ingest_wide(_raw(spark, data_dir))


def catalog_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files of the delivery's folders and why some of them must not be read."""
    return folders.catalog_folders(read_table(spark, data_dir, "delivered_files"))
