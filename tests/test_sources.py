"""Sources against independent plain-Python readings of the same input, and the write-once sinks."""

from __future__ import annotations

import csv
import datetime as dt
import math
import os
import re
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlens.schema import RECORD_COLUMNS, RECORD_FIELDS, RECORD_TYPES
from rosterlens.sources import combine, sinks, workbooks
from rosterlens.sources.records import read_employee_records, read_table
from rosterlens.sources.sheets import load_sheet_exports, run_sheet_exports, written_exports

LINE_SCHEMA = "file_name string, line_no long, line string"


# ---------------------------------------------------------------- a plain reading of CSV lines

def _py_date(text):
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        y, m, d = map(int, text.split("-"))
    elif re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        m, d, y = map(int, text.split("/"))
    else:
        return None
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _py_value(text, dtype):
    if text is None or text == "":
        return None
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.DateType):
        return _py_date(text)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        t = text.strip()
        return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else None
    try:
        return float(text)
    except ValueError:
        return None


def py_sheet_exports(lines: pd.DataFrame):
    """Records and quarantined keys of raw CSV lines, read with Python's csv module."""
    lines = lines.drop_duplicates(["file_name", "line_no"])
    headers = {}
    for r in lines[lines.line_no == 1].itertuples():
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        text = text[1:] if text.startswith("\ufeff") else text
        names = next(csv.reader([text]))
        headers[r.file_name] = ["Original_DS" if n == "Original DS" else n for n in names]
    records, bad = {}, set()
    for r in lines[lines.line_no > 1].itertuples():
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if text.strip() == "":
            continue
        names = headers.get(r.file_name)
        fields = next(csv.reader([text]))
        if names is None or len(fields) != len(names):
            bad.add((r.file_name, r.line_no))
            continue
        row = dict(zip(names, fields))
        records[(r.file_name, r.line_no)] = tuple(_py_value(row.get(n), RECORD_TYPES[n]) for n in RECORD_COLUMNS)
    return records, bad


def _spark_records(df):
    out = {}
    for r in df.collect():
        out[(r.file_name, r.line_no)] = tuple(r[c] for c in RECORD_COLUMNS)
    return out


def _same_value(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-12)
    return a == b


def assert_same_records(got: dict, expected: dict):
    assert got.keys() == expected.keys()
    for k in expected:
        for name, a, b in zip(RECORD_COLUMNS, got[k], expected[k]):
            assert _same_value(a, b), (k, name, a, b)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_sheet_exports_match_plain_csv_reading(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = read_table(spark, data_dir, "sheet_lines")
    records, bad = load_sheet_exports(lines)
    exp_records, exp_bad = py_sheet_exports(lines.toPandas())
    assert_same_records(_spark_records(records), exp_records)
    assert {(r.file_name, r.line_no) for r in bad.collect()} == exp_bad


HEADER = ",".join(n if n != "Original_DS" else "Original DS" for n in RECORD_COLUMNS)


def _line(**values):
    return ",".join(values.get(n, "") for n in RECORD_COLUMNS)


def test_sheet_exports_dirty_lines(spark):
    # Made-up export lines for the test, with every kind of dirt the loader must survive.
    rev = list(reversed(RECORD_COLUMNS))
    rev_header = ",".join(n if n != "Original_DS" else "Original DS" for n in rev)
    good = _line(Employee_Name='"Reed, Ana"', EmpID="101", PayRate="21.5", DOB="2/6/1984",
                 DateofHire="2019-01-05", Sex="F ", State=" TX", Original_DS="Y")
    quoted = _line(Employee_Name='"Said ""Jo"" Lee"', EmpID="102", DateofHire="N/A", DateofTermination="00/00/0000",
                   DOB="2019-13-40", PayRate="abc", EmpSatisfaction="4")
    rows = [
        ("a.csv", 1, "\ufeff" + HEADER + "\r"),
        ("a.csv", 2, good + "\r"),
        ("a.csv", 3, quoted),
        ("a.csv", 4, ""),
        ("a.csv", 5, "   \r"),
        ("a.csv", 6, "only,three,fields"),
        ("a.csv", 7, good + ",extra"),
        ("a.csv", 2, good + "\r"),
        ("a_resend.csv", 1, HEADER),
        ("a_resend.csv", 2, good),
        ("b.csv", 1, rev_header),
        ("b.csv", 2, ",".join({"EmpID": "201", "Department": "Production  ", "DateofHire": "12/31/2020"}.get(n, "") for n in rev)),
        ("c.csv", 5, good),
    ]
    records, bad = load_sheet_exports(spark.createDataFrame(rows, LINE_SCHEMA))
    got = {(r.file_name, r.line_no): r for r in records.collect()}
    assert sorted(got) == [("a.csv", 2), ("a.csv", 3), ("a_resend.csv", 2), ("b.csv", 2)]
    a2 = got[("a.csv", 2)]
    assert (a2.Employee_Name, a2.EmpID, a2.PayRate, a2.Sex, a2.State, a2.Original_DS) == ("Reed, Ana", 101, 21.5, "F ", " TX", "Y")
    assert (a2.DOB, a2.DateofHire) == (dt.date(1984, 2, 6), dt.date(2019, 1, 5))
    a3 = got[("a.csv", 3)]
    assert a3.Employee_Name == 'Said "Jo" Lee'
    assert (a3.DateofHire, a3.DateofTermination, a3.DOB, a3.PayRate, a3.EmpSatisfaction) == (None, None, None, None, 4)
    b2 = got[("b.csv", 2)]
    assert (b2.EmpID, b2.Department, b2.DateofHire) == (201, "Production  ", dt.date(2020, 12, 31))
    reasons = {(r.file_name, r.line_no): r.reason for r in bad.collect()}
    assert reasons == {
        ("a.csv", 6): "expected 36 fields, found 3",
        ("a.csv", 7): "expected 36 fields, found 37",
        ("c.csv", 5): "no header",
    }
    assert_same_records(_spark_records(records), py_sheet_exports(pd.DataFrame(rows, columns=["file_name", "line_no", "line"]))[0])


# ---------------------------------------------------------------- workbooks

CELL_SCHEMA = ("file_name string, sheet_index int, sheet_name string, row_no int, col_no int, "
               "cell_type string, value string, number_format string")


def test_workbook_cells_to_records(spark):
    # Made-up workbook cells for the test.
    header = ["EmpID", "Employee_Name", "DOB", "DateofHire", "PayRate", "Original DS", "Notes", "EmpSatisfaction"]
    cells = [("w1.xlsx", 1, "Staff", 1, i + 1, "s", h, "General") for i, h in enumerate(header)]
    cells += [
        ("w1.xlsx", 1, "Staff", 2, 1, "n", "18000000017", "General"),
        ("w1.xlsx", 1, "Staff", 2, 2, "s", "Verwick, Mary Jo", "General"),
        ("w1.xlsx", 1, "Staff", 2, 3, "n", "25569", "m/d/yyyy"),
        ("w1.xlsx", 1, "Staff", 2, 4, "s", "7/4/2019", "@"),
        ("w1.xlsx", 1, "Staff", 2, 5, "n", "22.5", "0.00"),
        ("w1.xlsx", 1, "Staff", 2, 6, "str", "N", "General"),
        ("w1.xlsx", 1, "Staff", 2, 8, "n", "4.0", "General"),
        ("w1.xlsx", 1, "Staff", 3, 1, "n", "18000000022", "General"),
        ("w1.xlsx", 1, "Staff", 3, 2, "s", "", "General"),
        ("w1.xlsx", 1, "Staff", 3, 3, "e", "#N/A", "General"),
        ("w1.xlsx", 1, "Staff", 3, 4, "s", "not a date", "@"),
        ("w1.xlsx", 1, "Staff", 3, 5, "e", "#VALUE!", "General"),
        ("w1.xlsx", 1, "Staff", 4, 7, "s", "only an unknown column", "General"),
        ("w1.xlsx", 2, "Lists", 1, 1, "s", "EmpID", "General"),
        ("w1.xlsx", 2, "Lists", 2, 1, "n", "1", "General"),
    ]
    got = {(r.file_name, r.row_no): r for r in workbooks.load_workbooks(spark.createDataFrame(cells, CELL_SCHEMA)).collect()}
    assert sorted(got) == [("w1.xlsx", 2), ("w1.xlsx", 3), ("w1.xlsx", 4)]
    r2 = got[("w1.xlsx", 2)]
    assert (r2.EmpID, r2.Employee_Name, r2.DOB, r2.DateofHire, r2.PayRate, r2.Original_DS, r2.EmpSatisfaction) == (
        18000000017, "Verwick, Mary Jo", dt.date(1970, 1, 1), dt.date(2019, 7, 4), 22.5, "N", 4)
    r3 = got[("w1.xlsx", 3)]
    assert (r3.EmpID, r3.Employee_Name, r3.DOB, r3.DateofHire, r3.PayRate) == (18000000022, None, None, None, None)
    r4 = got[("w1.xlsx", 4)]
    assert all(r4[c] is None for c in RECORD_COLUMNS)


# ---------------------------------------------------------------- combined table and sinks

def test_combine_keeps_every_row_and_nulls_nan(spark, small_dir):
    records = read_employee_records(spark, small_dir)
    sheet_records, _ = load_sheet_exports(read_table(spark, small_dir, "sheet_lines"))
    wb = workbooks.load_workbooks(read_table(spark, small_dir, "workbook_cells"))
    out = combine.combine_record_sources(records, sheet_records, wb)
    counts = {r.source: r["count"] for r in out.groupBy("source").count().collect()}
    assert counts == {"records": records.count(), "sheet": sheet_records.count(), "workbook": wb.count()}
    assert out.columns == ["source", *RECORD_COLUMNS]
    doubles = [n for n, t in RECORD_FIELDS if isinstance(t, T.DoubleType)]
    assert out.where(" OR ".join(f"isnan({c})" for c in doubles)).count() == 0


def test_write_table_runs_never_mix(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    first = sinks.write_table(spark.range(3), root)
    second = sinks.write_table(spark.range(5), root)
    assert first.count() == 3 and second.count() == 5
    assert sinks.read_latest(spark, root).count() == 5
    # A run that stopped before committing (no _SUCCESS marker) is ignored.
    os.makedirs(f"{root}/run=99999999T999999999-stopped")
    assert sinks.read_latest(spark, root).count() == 5
    assert len(os.listdir(root)) == 3


def test_write_batch_once_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/batches"
    schema = T.StructType([T.StructField("id", T.LongType())])
    sinks.write_batch_once(spark.range(2), root, 0)
    sinks.write_batch_once(spark.range(2), root, 0)
    sinks.write_batch_once(spark.range(3), root, 1)
    got = sinks.read_batches(spark, root, schema)
    assert sorted((r.id, r.batch) for r in got.collect()) == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 1)]
    assert sinks.read_batches(spark, root, schema, upto=0).count() == 2


def test_csv_copy_keeps_blanks(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    df = spark.createDataFrame([(" lead", "trail ", 1)], "a string, b string, n int")
    back = sinks.write_table(df, root, fmt="csv")
    assert tuple(back.first()) == (" lead", "trail ", 1)


def test_read_csv_with_schema_and_inferred(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    # Made-up rows for the test: a quoted comma, a doubled quote and blanks kept at both ends.
    df = spark.createDataFrame([("Reed, Ana", 3, 21.5), (' Said "Jo" ', 4, None)], "name string, n int, pay double")
    run = sinks.write_csv_run(df, root)
    typed = sinks.read_csv(spark, run, schema=df.schema)
    assert sorted(tuple(r) for r in typed.collect()) == sorted(tuple(r) for r in df.collect())
    inferred = sinks.read_csv(spark, run)
    assert dict(inferred.dtypes) == {"name": "string", "n": "int", "pay": "double"}


def test_records_and_quarantine_appear_together(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up lines: the first delivery has a malformed line, the second has none.
    rows = [("f", 1, "EmpID,Sex"), ("f", 2, "5,F"), ("f", 3, "6"), ("g", 2, "x")]
    schema = "file_name string, line_no long, line string"
    run_sheet_exports(spark, spark.createDataFrame(rows, schema), out)
    records, bad = written_exports(spark, out)
    assert [(r.file_name, r.line_no, r.EmpID, r.Sex) for r in records.collect()] == [("f", 2, 5, "F")]
    assert sorted(map(tuple, bad.collect())) == [("f", 3, "6", "expected 2 fields, found 1"), ("g", 2, "x", "no header")]
    with pytest.raises(Exception, match="made to fail"):
        run_sheet_exports(spark, spark.createDataFrame(rows[:2], schema).withColumn("line", F.raise_error(F.lit("made to fail"))), out)
    assert [df.count() for df in written_exports(spark, out)] == [1, 2]
    assert run_sheet_exports(spark, spark.createDataFrame(rows[:2], schema), out).count() == 1
    assert [df.count() for df in written_exports(spark, out)] == [1, 0]
