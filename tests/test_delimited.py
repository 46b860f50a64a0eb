"""Delimited files of several encodings, read whole and cut into many splits."""

import csv
import io
from pathlib import Path

import pytest

from reckon.sources.delimited import read_delimited

# Made-up extracts: fields with quotes, delimiters and line breaks, blank lines and a file without rows.
ROWS = [["渠道", "名称"], ["堂食", 'a "b", c'], ["x\ny\n\nz", ""], [], ["外卖"], ["\r\n", '"'], ["end", "1" * 300]]
WEST = [["Café", "1"], ["naïve\n", "2"]]


def content(rows, encoding, line_end="\n"):
    out = io.StringIO()
    csv.writer(out, lineterminator=line_end).writerows(rows)
    return out.getvalue().encode(encoding)


@pytest.mark.parametrize("split_bytes", ["128m", "16b"])
def test_records_survive_encodings_and_splits(spark, scratch, split_bytes):
    files = {"bom.csv": content(ROWS, "utf-8-sig"), "plain.csv": content(ROWS * 5, "utf-8", "\r\n"),
             "gbk.csv": content(ROWS, "gbk"), "west.csv": content(WEST, "cp1252"), "none.csv": b"",
             "broken.csv": b"a,b\n\x81\xff\x81\n", "other.txt": b"not,read\n"}
    for name, data in files.items():
        (Path(scratch) / name).write_bytes(data)
    keys = {"spark.sql.files.maxPartitionBytes": split_bytes, "spark.sql.files.openCostInBytes": "1b"}
    before = {k: spark.conf.get(k) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        got = read_delimited(spark, scratch).orderBy("source_file", "row_no").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    read = {}
    for r in got:
        read.setdefault((r.source_file, r.encoding), []).append((r.row_no, r.fields))
    assert read.pop(("broken.csv", None)) == [(None, [])]
    assert read == {key: list(enumerate(rows, 1)) for key, rows in {
        ("bom.csv", "utf-8-sig"): ROWS, ("plain.csv", "utf-8-sig"): ROWS * 5, ("gbk.csv", "gbk"): ROWS,
        ("west.csv", "cp1252"): WEST}.items()}
    assert [r.error is None for r in got if r.source_file != "broken.csv"].count(False) == 0
