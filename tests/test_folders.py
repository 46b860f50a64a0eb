"""Folder catalogue, workbooks by worksheet and detector details, over small files written here."""

import zipfile
from pathlib import Path

from reckon.sources import detector_details, folders, workbooks

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006/relationships"


def write_workbook(path: Path, sheets: dict[str, str], shared: str = "") -> None:
    """A workbook made up for the tests; each sheet is given as the XML of its rows."""
    with zipfile.ZipFile(path, "w") as z:
        names = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="r{i}"/>' for i, n in enumerate(sheets))
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{REL}"><sheets>{names}</sheets></workbook>')
        parts = "".join(f'<Relationship Id="r{i}" Target="worksheets/s{i}.xml"/>' for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PACKAGE}">{parts}</Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{shared}</sst>")
        for i, rows in enumerate(sheets.values()):
            z.writestr(f"xl/worksheets/s{i}.xml", f"<worksheet {MAIN}><sheetData>{rows}")


def test_catalogue_of_a_real_folder(spark, scratch):
    names = ["a/销售 明细.xlsx", "a/~$x.xlsx", "b c/Duplicate_Analysis_1.csv", "b c/notes.txt", "top.CSV", "b c/100%.csv"]
    for n in names:
        (Path(scratch) / n).parent.mkdir(exist_ok=True)
        (Path(scratch) / n).write_bytes(b"" if n == "top.CSV" else b"x" * 5)
    files = folders.relative_to(folders.list_folder(spark, scratch), scratch)
    got = {r.path: (r.folder, r.name, r.bytes, r.reason) for r in folders.catalog_folders(files).collect()}
    assert got == {"a/销售 明细.xlsx": ("a", "销售 明细.xlsx", 5, None), "a/~$x.xlsx": ("a", "~$x.xlsx", 5, "lock"),
                   "b c/Duplicate_Analysis_1.csv": ("b c", "Duplicate_Analysis_1.csv", 5, "output"),
                   "b c/notes.txt": ("b c", "notes.txt", 5, "type"), "top.CSV": ("", "top.CSV", 0, None),
                   "b c/100%.csv": ("b c", "100%.csv", 5, None)}
    patterns = ["明细", "B C", "missing"]
    assert {r.path for r in folders.catalog_folders(files, patterns).collect()} == set(got) - {"a/~$x.xlsx", "top.CSV"}
    assert folders.unmatched_patterns(files, patterns) == ["missing"]


def test_workbooks_skip_phonetic_guides_and_withhold_broken_files(spark, scratch):
    shared = "<si><t>東京</t><rPh sb='0' eb='2'><t>トウキョウ</t></rPh></si><si><r><t>a</t></r><r><t>b</t></r></si>"
    row = "<row r='{}'><c t='s'><v>{}</v></c></row>"
    end = "</sheetData></worksheet>"
    write_workbook(Path(scratch) / "good.XLSX", {"S": row.format(2, 0) + end, "T": row.format(1, 1) + end}, shared)
    # The first sheet is whole, the second breaks off.
    write_workbook(Path(scratch) / "breaks.xlsx", {"S": row.format(1, 0) + end, "T": row.format(1, 1) + "<row r='2'><c"}, shared)
    (Path(scratch) / "empty.xlsx").write_bytes(b"")
    (Path(scratch) / "~$good.xlsx").write_bytes(b"lock")
    got = workbooks.read_workbooks(spark, scratch).collect()
    assert sorted((r.sheet, r.row_no, r.cells) for r in got if r.error is None) == [("S", 1, []), ("S", 2, ["東京"]), ("T", 1, ["ab"])]
    assert sorted(r.source_file for r in got if r.error is not None) == ["breaks.xlsx", "empty.xlsx"]


def test_details_follow_their_headers(spark, scratch):
    # Details rows made up for the test.
    first = ('﻿"TKT_SET_NUM", tkt num ,Month,Total_Amount,Total Amount(HKD),Duplicate Set Key\r\n'
             '\r\nold,5" x,2023-01,9,"1,200.50",K1\r\n"a\r\nb",,,,inf\r\n')
    (Path(scratch) / "DUPLICATE_details_1.csv").write_bytes(first.encode())
    (Path(scratch) / "duplicate_details_2.CSV").write_bytes("Source_File,FLIGHT DATE\nZürich, x \n".encode("cp1252"))
    (Path(scratch) / "duplicate_details_3.csv").write_bytes(b"TKT_NUM\n\x81\n")
    (Path(scratch) / "other.csv").write_bytes(b"TKT_NUM\n1\n")
    rows = detector_details.read_details(spark, scratch)
    got = sorted(detector_details.type_details(rows).collect())
    assert [tuple(r) for r in got] == [
        ("DUPLICATE_details_1.csv", 1, "K1", None, '5" x', None, None, None, "2023-01", None, 1200.5),
        ("DUPLICATE_details_1.csv", 2, None, None, None, None, None, None, None, None, None),
        ("duplicate_details_2.CSV", 1, None, "Zürich", None, None, None, "x", None, None, None)]
    files = {r.path: (r.encoding, r.records, r.missing and len(r.missing)) for r in detector_details.summarise_files(rows).collect()}
    assert files == {"DUPLICATE_details_1.csv": ("utf-8-sig", 2, 5), "duplicate_details_2.CSV": ("cp1252", 1, 7),
                     "duplicate_details_3.csv": (None, 0, None)}
