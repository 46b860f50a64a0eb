"""The duplicate detector's details files, delivered as CSV with headers that drift, as one typed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.functions.text import clean
from reckon.operators.joins import lookup_join
from reckon.sources.delimited import read_delimited
from reckon.sources.folders import relative_to

# Our columns and the headers that may stand for each; the first one present counts.
HEADERS = {
    "duplicate_set_key": ["duplicate set key", "tkt set num"],
    "source_file": ["source file"],
    "tkt_num": ["tkt num"],
    "coupon_number": ["coupon number"],
    "flight_no": ["flight no"],
    "flight_date": ["flight date"],
    "month": ["month", "flight yearmonth"],
    "proposed_adjustment": ["proposed adjustment"],
    "total_amount_hkd": ["total amount(hkd)", "total amount hkd", "total amount"],
}
FILE_PATTERN = "*[dD][uU][pP][lL][iI][cC][aA][tT][eE]_[dD][eE][tT][aA][iI][lL][sS]*.[cC][sS][vV]"
ENCODINGS = ("utf-8-sig", "cp1252")
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def read_details(spark: SparkSession, root: str) -> DataFrame:
    """Records of all details files under ``root``, with paths relative to it."""
    return relative_to(read_delimited(spark, root, FILE_PATTERN, ENCODINGS, blank_lines=False), root)


def _positions(rows: DataFrame) -> DataFrame:
    """Per file, the place from 1 at which each column stands, or NULL."""
    header = F.transform("fields", lambda h: F.trim(F.translate(F.lower(h), "_", " ")))
    place = lambda names: F.coalesce(*[F.nullif(F.array_position("header", n), F.lit(0)) for n in names])
    return (rows.where(F.col("row_no") == 1).select("path", header.alias("header"))
            .select("path", *[place(names).cast("int").alias(f"at_{c}") for c, names in HEADERS.items()]))


def _amount(text: Column) -> Column:
    digits = F.trim(F.replace(text, F.lit(","), F.lit("")))
    value = F.when(digits.rlike(NUMBER), digits.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def type_details(rows: DataFrame) -> DataFrame:
    """One typed row per record after each file's header; ``row_no`` counts them from 1.

    Texts are stripped, empty or missing ones are NULL, and an amount that is no
    finite number is NULL.  Files that could not be decoded give no rows; see
    ``summarise_files``.
    """
    body = lookup_join(rows.where(F.col("row_no") > 1), _positions(rows), "path", "inner")
    cell = lambda c: F.when(F.col(f"at_{c}").isNotNull(), F.try_element_at("fields", F.col(f"at_{c}")))
    return body.select("path", (F.col("row_no") - 1).alias("row_no"), *[
        (_amount(cell(c)) if c == "total_amount_hkd" else clean(cell(c))).alias(c) for c in HEADERS])


def summarise_files(rows: DataFrame) -> DataFrame:
    """Per file: ``encoding`` (NULL if it can't be decoded), ``records`` and ``missing`` columns.  Names no ticket."""
    files = rows.groupBy("path").agg(F.max("encoding").alias("encoding"), F.count_if(F.col("row_no") > 1).alias("records"))
    missing = F.array_compact(F.array(*[F.when(F.col(f"at_{c}").isNull(), F.lit(c)) for c in HEADERS]))
    return files.join(_positions(rows).select("path", missing.alias("missing")), "path", "left")
