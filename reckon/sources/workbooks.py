"""Reading spreadsheet workbooks (xlsx) into raw rows.

A workbook is an archive with one part per worksheet.  A first step lists the
worksheets of all files; each is then parsed by a task of its own, which reads
just its part of the archive from the file system and emits rows in bounded
batches.  Of a whole workbook a task holds only the shared strings.
Every row keeps its provenance (file, sheet, 1-based row number); empty rows
are emitted too, since blank-row layout and header search depend on them.
A file that cannot be read to its end yields one row with ``error`` set and
none of its rows, and the batch continues.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import uuid
import zipfile
from collections.abc import Iterator
from xml.etree.ElementTree import iterparse

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.operators.headers import readable
from reckon.session import checkpoint_root
from reckon.sources.folders import list_folder, open_file

RAW_SCHEMA = "path string, source_file string, sheet string, row_no long, cells array<string>, error string"
SHEET_SCHEMA = "path string, sheet string, part string, error string"
NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
NS_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Built-in number formats that display dates or times.
DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
BATCH_ROWS = 10_000
EPOCH = dt.datetime(1899, 12, 30)


def _col_index(ref: str) -> int:
    """0-based column of a cell reference such as 'AB12'."""
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _text(el) -> str:
    """Text of a string item, plain or in formatted runs, without its phonetic guide.

    Control characters stored as _xHHHH_ are restored.
    """
    raw = "".join(t.text or "" for path in (f"{NS_MAIN}t", f"{NS_MAIN}r/{NS_MAIN}t") for t in el.findall(path))
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), raw) if "_x" in raw else raw


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    out = []
    with z.open("xl/sharedStrings.xml") as f:
        for _, el in iterparse(f):
            if el.tag == f"{NS_MAIN}si":
                out.append(_text(el))
                el.clear()
    return out


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date or time."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    custom_dates, styles = set(), []
    with z.open("xl/styles.xml") as f:
        root = None
        for _, el in iterparse(f):
            root = el
        for nf in root.iter(f"{NS_MAIN}numFmt"):
            code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", nf.get("formatCode", ""))
            if re.search(r"[ymdhs]", code, re.I):
                custom_dates.add(int(nf.get("numFmtId")))
        xfs = root.find(f"{NS_MAIN}cellXfs")
        for xf in (xfs if xfs is not None else []):
            styles.append(int(xf.get("numFmtId", "0")))
    return {i for i, n in enumerate(styles) if n in DATE_FORMAT_IDS or n in custom_dates}


def _sheets(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    rels = {}
    with z.open("xl/_rels/workbook.xml.rels") as f:
        for _, el in iterparse(f):
            if el.tag == f"{NS_PKG}Relationship":
                target = el.get("Target")
                path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
                rels[el.get("Id")] = path
    out = []
    with z.open("xl/workbook.xml") as f:
        for _, el in iterparse(f):
            if el.tag == f"{NS_MAIN}sheet":
                out.append((el.get("name"), rels[el.get(f"{NS_REL}id")]))
    return out


def _cell_value(c, shared: list[str], date_styles: set[int]) -> str | None:
    t = c.get("t")
    if t == "inlineStr":
        is_ = c.find(f"{NS_MAIN}is")
        return _text(is_) if is_ is not None else None
    v = c.find(f"{NS_MAIN}v")
    if v is None or v.text is None:
        return None
    if t == "s":
        return shared[int(v.text)]
    if t == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    if t in ("str", "e"):
        return v.text
    if int(c.get("s", "0")) in date_styles:
        try:
            return (EPOCH + dt.timedelta(days=float(v.text))).strftime("%Y-%m-%d %H:%M:%S")
        except (ValueError, OverflowError):
            return v.text
    return v.text


def _parse_sheet(z: zipfile.ZipFile, part: str, shared: list[str], date_styles: set[int]) -> Iterator[tuple[int, list]]:
    """(row number, cells) of one worksheet; rows that the file leaves out are empty."""
    last = 0
    with z.open(part) as f:
        for _, el in iterparse(f):
            if el.tag != f"{NS_MAIN}row":
                continue
            r = int(el.get("r", last + 1))
            for missing in range(last + 1, r):
                yield missing, []
            cells: list[str | None] = []
            for c in el.iter(f"{NS_MAIN}c"):
                ref = c.get("r")
                i = _col_index(ref) if ref else len(cells)
                cells.extend([None] * (i - len(cells)))
                cells.append(_cell_value(c, shared, date_styles))
            yield r, cells
            last = r
            el.clear()


def parse_workbook(name: str, content: bytes, all_sheets: bool = True) -> Iterator[tuple]:
    """Rows (source_file, sheet, row_no, cells, error) of one workbook; cached formula values are used."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared, date_styles = _shared_strings(z), _date_styles(z)
        for sheet, part in _sheets(z) if all_sheets else _sheets(z)[:1]:
            for r, cells in _parse_sheet(z, part, shared, date_styles):
                yield name, sheet, r, cells, None


def _problem(e: Exception) -> str:
    return f"{type(e).__name__}: {e}"


def _list_sheets(all_sheets: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                try:
                    with open_file(path) as f, zipfile.ZipFile(f) as z:
                        found = [(path, *s, None) for s in (_sheets(z) if all_sheets else _sheets(z)[:1])]
                except Exception as e:  # whatever a damaged file leads to, the others are read
                    found = [(path, None, None, _problem(e))]
                yield pd.DataFrame(found, columns=["path", "sheet", "part", "error"])
    return run


def _read_sheets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["path", "source_file", "sheet", "row_no", "cells", "error"]
    for batch in batches:
        for path, sheet, part, error in batch.itertuples(index=False):
            name, rows = posixpath.basename(path), []
            try:
                if error is not None:
                    rows.append((path, name, None, None, [], error))
                else:
                    with open_file(path) as f, zipfile.ZipFile(f) as z:
                        for r, cells in _parse_sheet(z, part, _shared_strings(z), _date_styles(z)):
                            rows.append((path, name, sheet, r, cells, None))
                            if len(rows) == BATCH_ROWS:
                                yield pd.DataFrame(rows, columns=columns).astype({"row_no": "Int64"})
                                rows = []
            except Exception as e:  # whatever a damaged sheet leads to, the other files are read
                rows = [(path, name, None, None, [], _problem(e))]
            yield pd.DataFrame(rows, columns=columns).astype({"row_no": "Int64"})


def read_workbooks(spark: SparkSession, root: str, pattern: str = "*.[xX][lL][sS][xX]", all_sheets: bool = True) -> DataFrame:
    """Raw rows (source_file, sheet, row_no, cells, error) of every workbook under ``root`` that matches ``pattern``.

    Folders are searched to any depth; lock files and earlier outputs of the
    duplicate detector are passed over.  What was parsed is written below
    ``spark.checkpoint.dir`` first, since only the end of a file shows whether
    its rows may be used.
    """
    files = list_folder(spark, root, pattern)
    files = readable(files.withColumn("source_file", F.substring_index("path", "/", -1))).select("path")
    sheets = files.mapInPandas(_list_sheets(all_sheets), SHEET_SCHEMA)
    parsed = f"{checkpoint_root(spark)}/workbooks-{uuid.uuid4().hex}"
    sheets.repartition("path", "sheet").mapInPandas(_read_sheets, RAW_SCHEMA).write.parquet(parsed)
    rows = spark.read.schema(RAW_SCHEMA).parquet(parsed)
    errors = rows.where(F.col("error").isNotNull()).groupBy("path", "source_file").agg(F.min("error").alias("error"))
    whole = rows.join(errors, "path", "left_anti").drop("path")
    return whole.unionByName(errors.drop("path"), allowMissingColumns=True)
