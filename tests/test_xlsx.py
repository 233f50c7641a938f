"""Decoding .xlsx workbook files into cells and records."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import zipfile

from rosterlens.sources.xlsx import read_workbook_cells, read_workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _write_workbook(path: str) -> None:
    """A small made-up workbook: a staff sheet with shared, inline, numeric, date and error cells, and a list sheet."""
    files = {
        "xl/workbook.xml": f'<workbook {NS} {RNS}><sheets><sheet name="Staff" sheetId="1" r:id="rId1"/>'
                           f'<sheet name="Lists" sheetId="2" r:id="rId2"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                      '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                                      '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst {NS}><si><t>EmpID</t></si><si><t>Employee_Name</t></si><si><t>DOB</t></si>'
                                f'<si><t>PayRate</t></si><si><t>Original DS</t></si>'
                                f'<si><r><t>Reed, </t></r><r><t>Ana</t></r></si></sst>',
        "xl/styles.xml": f'<styleSheet {NS}><numFmts><numFmt numFmtId="164" formatCode="m/d/yyyy"/></numFmts>'
                         f'<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="2"/></cellXfs></styleSheet>',
        "xl/worksheets/sheet1.xml": f'<worksheet {NS}><sheetData>'
                                    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
                                    '<c r="C1" t="s"><v>2</v></c><c r="D1" t="s"><v>3</v></c><c r="E1" t="s"><v>4</v></c></row>'
                                    '<row r="2"><c r="A2"><v>18000000017</v></c><c r="B2" t="s"><v>5</v></c>'
                                    '<c r="C2" s="1"><v>25569</v></c><c r="D2" s="2"><v>22.5</v></c>'
                                    '<c r="E2" t="inlineStr"><is><t>N</t></is></c></row>'
                                    '<row r="4"><c r="A4"><v>18000000022</v></c><c r="C4" t="e"><v>#N/A</v></c></row>'
                                    '</sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet {NS}><sheetData><row r="1"><c r="A1"><v>7</v></c></row></sheetData></worksheet>',
    }
    with zipfile.ZipFile(path, "w") as zf:
        for name, text in files.items():
            zf.writestr(name, text)


def test_decode_cells_and_records(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(folder + "/site-00")
    _write_workbook(folder + "/site-00/staff.xlsx")
    cells = {(r.sheet_index, r.row_no, r.col_no): r for r in read_workbook_cells(spark, folder).collect()}
    assert cells[(1, 1, 5)].value == "Original DS"
    assert (cells[(1, 2, 2)].cell_type, cells[(1, 2, 2)].value) == ("s", "Reed, Ana")
    assert (cells[(1, 2, 3)].cell_type, cells[(1, 2, 3)].number_format) == ("n", "m/d/yyyy")
    assert cells[(1, 2, 5)].cell_type == "str" and cells[(1, 4, 3)].cell_type == "e"
    assert cells[(2, 1, 1)].sheet_name == "Lists"
    records = {r.row_no: r for r in read_workbooks(spark, folder).collect()}
    assert sorted(records) == [2, 4]
    r2 = records[2]
    assert (r2.EmpID, r2.Employee_Name, r2.DOB, r2.PayRate, r2.Original_DS) == (
        18000000017, "Reed, Ana", dt.date(1970, 1, 1), 22.5, "N")
    assert (records[4].EmpID, records[4].DOB) == (18000000022, None)
