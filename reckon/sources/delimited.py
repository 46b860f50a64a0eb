"""Reading delimited text extracts whose encoding differs from file to file.

Spark's own CSV reader takes neither GBK nor Windows code pages and rewrites
line breaks inside fields.  Here Spark lists the files and deals them to tasks,
and each task streams its files through Python's ``csv``, so memory does not
grow with a file.  Only a quote that starts a field encloses it; any other
quote is text.
"""

from __future__ import annotations

import csv
import io
import posixpath
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.sources.folders import list_folder, open_file

DEFAULT_ENCODINGS = ("utf-8-sig", "gbk", "cp1252")
ROWS = "path string, source_file string, encoding string, row_no bigint, fields array<string>, error string"
BATCH_ROWS = 5_000
CHUNK = 1 << 20


def find_encoding(path: str, encodings: tuple[str, ...]) -> str | None:
    """The first of ``encodings`` that decodes the whole file."""
    for encoding in encodings:
        try:
            with io.TextIOWrapper(open_file(path), encoding) as text:
                while text.read(CHUNK):
                    pass
            return encoding
        except UnicodeDecodeError:
            continue
    return None


def _records(path: str, encodings: tuple[str, ...], delimiter: str, blank_lines: bool) -> Iterator[tuple]:
    name = posixpath.basename(path)
    encoding = find_encoding(path, encodings)
    if encoding is None:
        yield path, name, None, None, [], f"none of {', '.join(encodings)} decodes the file"
        return
    with io.TextIOWrapper(open_file(path), encoding, newline="") as text:
        records = csv.reader(text, delimiter=delimiter)
        for number, fields in enumerate((r for r in records if r or blank_lines), 1):
            yield path, name, encoding, number, fields, None


def read_delimited(spark: SparkSession, root: str, pattern: str = "*.csv", encodings: tuple[str, ...] = DEFAULT_ENCODINGS,
                   delimiter: str = ",", blank_lines: bool = True) -> DataFrame:
    """Rows (path, source_file, encoding, row_no, fields, error) of every matching file under ``root``.

    ``row_no`` counts a file's records from 1; blank lines are records without
    fields, or left out if ``blank_lines`` is false.  A file that none of the
    encodings decodes gives one row with an error and no row number.
    """
    columns = [c.split()[0] for c in ROWS.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            for path in batch["path"]:
                rows = []
                for row in _records(path, encodings, delimiter, blank_lines):
                    rows.append(row)
                    if len(rows) == BATCH_ROWS:
                        yield pd.DataFrame(rows, columns=columns).astype({"row_no": "Int64"})
                        rows = []
                yield pd.DataFrame(rows, columns=columns).astype({"row_no": "Int64"})
    return list_folder(spark, root, pattern).select("path").mapInPandas(run, ROWS)


def to_table(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Rows after the header line as named text columns; missing fields are NULL."""
    body = rows.where((F.col("row_no") > 1) & F.col("error").isNull())
    return body.select("source_file", "row_no", *[F.try_element_at("fields", F.lit(i + 1)).alias(c)
                                                  for i, c in enumerate(columns)])
