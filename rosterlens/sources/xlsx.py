"""Spreadsheet workbook files (``.xlsx``) to the cell layout that ``load_workbooks`` reads.

Files are read with Spark's ``binaryFile`` source and each is expanded into
one row per stored cell inside ``mapInPandas``, so decoding runs in parallel
across files on the executors.  A workbook is a zip archive and cannot be
split, so one task decodes one file; a sheet is bounded by the format's
1,048,576 rows.  Only the standard library (``zipfile``, ``xml.etree``) is used.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rosterlens.sources.workbooks import load_workbooks

CELL_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("sheet_index", T.IntegerType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("col_no", T.IntegerType()),
    T.StructField("cell_type", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("number_format", T.StringType()),
])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that workbooks refer to by id (common ones; others read as General).
BUILTIN_FORMATS = {
    0: "General", 1: "0", 2: "0.00", 3: "#,##0", 4: "#,##0.00", 9: "0%", 10: "0.00%",
    14: "m/d/yyyy", 15: "d-mmm-yy", 16: "d-mmm", 17: "mmm-yy", 22: "m/d/yyyy h:mm", 49: "@",
}

# Stored cell types: shared text, inline or formula text, error; everything else is a number.
_CELL_TYPES = {"s": "s", "inlineStr": "str", "str": "str", "e": "e"}


def _column_number(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref or "")
    n = 0
    for ch in letters.group(0) if letters else "":
        n = n * 26 + (ord(ch) - 64)
    return n


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(_MAIN + "t"))


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.iter(_MAIN + "si")]


def _style_formats(zf: zipfile.ZipFile) -> list[str]:
    if "xl/styles.xml" not in zf.namelist():
        return []
    root = ElementTree.fromstring(zf.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")): f.get("formatCode") for f in root.iter(_MAIN + "numFmt")}
    xfs = root.find(_MAIN + "cellXfs")
    out = []
    for xf in (xfs if xfs is not None else []):
        fid = int(xf.get("numFmtId", "0"))
        out.append(custom.get(fid) or BUILTIN_FORMATS.get(fid, "General"))
    return out


def _sheets(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(_PKG_REL + "Relationship")}
    book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    out = []
    for sheet in book.iter(_MAIN + "sheet"):
        target = targets[sheet.get(_REL + "id")]
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((sheet.get("name"), path))
    return out


def decode_workbook(file_name: str, content: bytes) -> Iterator[tuple]:
    """Every stored cell of a workbook as a row of ``CELL_SCHEMA``."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    strings, formats = _shared_strings(zf), _style_formats(zf)
    for index, (name, part) in enumerate(_sheets(zf), start=1):
        row_no = 0
        with zf.open(part) as stream:
            for _, node in ElementTree.iterparse(stream):
                if node.tag == _MAIN + "row":
                    row_no = int(node.get("r", row_no + 1))
                    for position, c in enumerate(node.iter(_MAIN + "c"), start=1):
                        kind = c.get("t", "n")
                        v = c.find(_MAIN + "v")
                        if kind == "inlineStr":
                            inline = c.find(_MAIN + "is")
                            value = _text_of(inline) if inline is not None else ""
                        elif v is None:
                            continue
                        elif kind == "s":
                            value = strings[int(v.text)]
                        else:
                            value = v.text or ""
                        style = int(c.get("s", "0"))
                        fmt = formats[style] if style < len(formats) else "General"
                        col = _column_number(c.get("r")) or position
                        yield (file_name, index, name, row_no, col, _CELL_TYPES.get(kind, "n"), value, fmt)
                    node.clear()

CELLS_AT_ONCE = 50_000


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cells of one workbook after the other, so many at a time that memory doesn't grow with their number."""
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            cells = decode_workbook(path, bytes(content))
            while rows := list(islice(cells, CELLS_AT_ONCE)):
                yield pd.DataFrame(rows, columns=CELL_SCHEMA.fieldNames())


def read_workbook_cells(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Cells of every workbook under ``path`` (files matching ``glob``, sub-folders included)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path))
    return files.select("path", "content").mapInPandas(_decode_batches, CELL_SCHEMA)


def read_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Sheet 1 of every workbook under ``path`` as typed 36-field employee records."""
    return load_workbooks(read_workbook_cells(spark, path, glob))
