"""Received workbooks decoded into one table."""

from __future__ import annotations

import io
import re
import zipfile

from brute import read_rows
from cohortkit.sources.workbooks import date_text, decode_files, received_workbooks

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(sheet: str) -> bytes:
    """A made-up workbook whose first sheet is stored as the second file; style 1 shows dates."""
    parts = {
        "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{LINKS}"><sheets><sheet name="Data" r:id="b"/><sheet name="Notes" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="a" Target="worksheets/sheet1.xml"/><Relationship Id="b" Target="worksheets/sheet2.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="170" formatCode="dd/mm/yyyy"/><numFmt numFmtId="171" formatCode="0.0&quot; days&quot;"/>'
        '</numFmts><cellXfs><xf/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>',
        "xl/sharedStrings.xml": f"<sst {MAIN}><si><t>Id</t></si><si><r><t>Rec</t></r><r><t>eived</t></r></si></sst>",
        "xl/worksheets/sheet1.xml": f"<worksheet {MAIN}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {MAIN}><sheetData>{sheet}</sheetData></worksheet>",
    }
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w") as zf:
        for name, text in parts.items():
            zf.writestr(name, text)
    return held.getvalue()


def test_cells_of_all_kinds_and_broken_files(spark):
    header = '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>Stay</t></is></c></row>'
    first = workbook(
        header
        + '<row r="2"><c r="A2"><v>7</v></c><c r="B2" s="1"><v>43831</v></c><c r="C2" s="2"><v>2.5</v></c></row>'
        + '<row r="3"><c r="A3" t="inlineStr"><is><t>NA</t></is></c></row><row r="4"/>'
        + '<row r="5"><c r="C5" t="b"><v>1</v></c></row>'
    )
    second = workbook('<row r="1"><c r="A1" t="s"><v>1</v></c></row><row r="2"><c r="A2" t="inlineStr"><is><t>soon</t></is></c></row>')
    files = [("a", first), ("b", second), ("c", first[:200]), ("d", None), ("e", workbook("")), ("f", workbook(header))]
    found = decode_files(spark.createDataFrame(files, "path string, content binary"))
    assert found.columns == ["origin", "Id", "Received", "Stay", "error"]
    rows = sorted((tuple(r) for r in found.where("error is null").collect()), key=str)
    assert rows == [("a", "7", "2020-01-01", "2.5", None), ("a", None, None, "TRUE", None), ("b", None, "soon", None, None)]
    assert sorted(r.origin for r in found.where("error is not null").collect()) == ["c", "d"]
    assert date_text("43831.5") == "2020-01-01 12:00:00"


def test_received_workbooks_are_whole(spark, small_dir):
    found = received_workbooks(spark, small_dir)
    assert {"PatientID", "Date Received", "Trial Name", "Form Date"} <= set(found.columns)
    rows = found.collect()
    readable = set()
    for book in read_rows(small_dir, "workbooks"):
        try:
            zipfile.ZipFile(io.BytesIO(book["content"]))
            readable.add(book["path"])
        except zipfile.BadZipFile:
            assert [r.origin for r in rows if r.error].count(book["path"]) == 1
    assert {r.origin for r in rows if not r.error} == readable
    dates = [r[name] for r in rows for name in ("Date Received", "Form Date") if r[name]]
    assert dates and all(re.match(r"\d{4}-\d\d-\d\d", d) for d in dates)
