"""Spreadsheet workbooks (Office Open XML ``.xlsx``) decoded on executors.

Spark has no spreadsheet source, so each task decodes the workbooks of its partition with the
standard library and emits one row per sheet row, its cells named by the workbook's own header.
Only the first sheet that a workbook lists is read. Cells may be shared or inline texts, booleans,
dates (written as ISO texts) or numbers (kept as their text). Empty cells and 'NA' are NULL, and
rows without any value are left out. A file that cannot be read gives one row that says why.

This module is pickled by value into the tasks, so executors need no copy of the package. Only
the column names reach the driver.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_M = "{%s}" % MAIN_NS

ROW_SCHEMA = "origin string, row_no int, cells map<string,string>, error string"
UNREADABLE = (zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, KeyError, IndexError, ValueError, StopIteration)

#: Numbers of the built-in cell formats that show dates or times.
DATE_FORMATS = {*range(14, 23), *range(45, 48)}


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(_M + "t"))


def first_sheet_path(zf: zipfile.ZipFile) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = next(wb.iter(_M + "sheet"))
    rid = sheet.get("{%s}id" % REL_NS)
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter("{%s}Relationship" % PKG_REL_NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def date_styles(zf: zipfile.ZipFile) -> set[int]:
    """The cell styles that show a number as a date or time."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    styles = ET.fromstring(zf.read("xl/styles.xml"))
    dates = set(DATE_FORMATS)
    for custom in styles.iter(_M + "numFmt"):
        # Letters in quotes, in brackets or after a backslash are shown as they are.
        if re.search("[ymdhs]", re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", custom.get("formatCode").lower())):
            dates.add(int(custom.get("numFmtId")))
    formats = styles.find(_M + "cellXfs")
    return {i for i, xf in enumerate([] if formats is None else formats) if int(xf.get("numFmtId", 0)) in dates}


def date_text(number: str) -> str:
    """The date, and the time if there is one, of a number of days."""
    seconds = round(float(number) * 86_400)
    time = dt.datetime(1899, 12, 30) + dt.timedelta(seconds=seconds)
    return time.isoformat(" ") if seconds % 86_400 else time.date().isoformat()


def decode_workbook(content: bytes) -> Iterator[tuple[int, list]]:
    """``(row_no, cells)`` for every row of the first sheet, cells as text or None."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in zf.namelist():
        shared = [_text(si) for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).iter(_M + "si")]
    dates = date_styles(zf)
    sheet = ET.fromstring(zf.read(first_sheet_path(zf)))
    for row in sheet.iter(_M + "row"):
        cells: dict[int, str | None] = {}
        for c in row.iter(_M + "c"):
            kind = c.get("t", "n")
            v = c.find(_M + "v")
            if kind == "inlineStr":
                value = _text(c.find(_M + "is")) if c.find(_M + "is") is not None else None
            elif v is None or v.text is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind == "b":
                value = "TRUE" if v.text.strip() == "1" else "FALSE"
            elif kind == "n" and int(c.get("s", 0)) in dates:
                value = date_text(v.text)
            else:
                value = v.text
            cells[_column_index(c.get("r"))] = value
        width = max(cells) + 1 if cells else 0
        yield int(row.get("r")), [cells.get(i) for i in range(width)]


def named_rows(content: bytes) -> list[tuple[int, list[tuple[str, str]]]]:
    """``(row_no, [(column, value), ...])`` for every row below the header that holds a value."""
    rows = decode_workbook(content)
    _, header = next(rows, (0, []))
    named = ((row_no, [(n, v) for n, v in zip(header, cells) if n and v not in (None, "", "NA")]) for row_no, cells in rows)
    # An empty row keeps the header's names known even where no column has a value.
    return [(0, [(n, None) for n in header if n]), *((row_no, cells) for row_no, cells in named if cells)]


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            try:
                rows, error = named_rows(content.as_py() or b""), None
            except UNREADABLE as problem:
                rows, error = [(None, [])], f"{type(problem).__name__}: {problem}"
            numbers, cells = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([path.as_py()] * len(rows), pa.string()),
                    pa.array(numbers, pa.int32()),
                    pa.array(cells, pa.map_(pa.string(), pa.string())),
                    pa.array([error] * len(rows), pa.string()),
                ],
                names=["origin", "row_no", "cells", "error"],
            )


def decode_files(files: DataFrame) -> DataFrame:
    """The first sheet of every workbook in ``files(path, content)``, stacked by column name.

    ``origin`` is the workbook's path. ``error`` is NULL but for a file that cannot be read, which
    has one row with the reason and no values.
    """
    # Decoded once: the checkpoint serves both the search for names and the data, and a lost
    # executor re-reads it instead of decoding again.
    rows = files.select("path", "content").mapInArrow(_decode_batches, ROW_SCHEMA).checkpoint()
    headers = rows.where("row_no = 0").select("origin", F.posexplode(F.map_keys("cells")).alias("place", "name"))
    names = headers.groupBy("name").agg(F.min(F.struct("origin", "place")).alias("first")).orderBy("first").collect()
    values = [F.element_at("cells", F.lit(r.name)).alias(r.name) for r in names]
    return rows.where("row_no > 0 or error is not null").select("origin", *values, "error")


def read_workbooks(spark: SparkSession, folder: str, origin_prefix: str | None = None) -> DataFrame:
    """Every ``.xlsx`` workbook under ``folder`` (searched recursively) as one table, with the path
    (relative to ``origin_prefix`` when given) as ``origin``. Reading fails at an unreadable file."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true").load(folder)
    if origin_prefix:
        files = files.withColumn("path", F.regexp_replace("path", "^" + re.escape(origin_prefix.rstrip("/")) + "/", ""))
    rows = decode_files(files)
    problem = F.raise_error(F.concat_ws(" ", F.lit("Unreadable workbook"), "origin", "error")).cast("boolean")
    return rows.where(F.when(F.col("error").isNull(), True).otherwise(problem)).drop("error")


def received_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the workbooks received from biobanks and consent offices, and the files that
    have to be sent again."""
    return decode_files(spark.read.parquet(f"{data_dir.rstrip('/')}/workbooks.parquet"))


def land_workbooks(spark: SparkSession, folder: str, target: str, fmt: str = "parquet", origin_prefix: str | None = None) -> None:
    """Convert every workbook under ``folder`` into one table at ``target``: Parquet, or
    pipe-separated text with a header (the layout the clinical file landing reads)."""
    df = read_workbooks(spark, folder, origin_prefix)
    if fmt == "parquet":
        df.write.mode("errorifexists").parquet(target)
    else:
        df.write.mode("errorifexists").option("sep", "|").option("header", True).option("nullValue", "").csv(target)
