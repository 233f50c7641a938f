"""Spreadsheet workbooks stored as cells: the first sheet of each workbook to employee records.

Input rows are cells ``(file_name, sheet_index, sheet_name, row_no, col_no,
cell_type, value, number_format)``.  Row 1 of sheet 1 names the field of each
column.  Cells meet their header through an equi-join on (file_name, col_no),
then one group-by on (file_name, row_no) gathers a row's cells into the 36
typed fields; a group holds one spreadsheet row, never a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlens.functions.dates import parse_date_sql
from rosterlens.functions.typing import cast_number_sql, whole_number_sql
from rosterlens.schema import HEADER_ALIASES, RECORD_COLUMNS, RECORD_FIELDS
from rosterlens.sources import sinks

# Day 0 of the 1900 date system as spreadsheets count it (serial 25569 is 1970-01-01).
SERIAL_EPOCH = "1899-12-30"
TEXT_DATE_FORMATS = ("M/d/yyyy",)


def _cell_value_sql(dtype: T.DataType) -> str:
    """SQL for a cell as ``dtype``: missing, empty text and error cells are null."""
    text = "CASE WHEN cell_type <> 'e' AND value <> '' THEN value END"
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.DateType):
        serial = f"try_cast(floor({cast_number_sql(text, T.DoubleType())}) AS INT)"
        return (f"CASE WHEN cell_type = 'n' THEN date_add(DATE '{SERIAL_EPOCH}', {serial}) "
                f"ELSE {parse_date_sql(text, TEXT_DATE_FORMATS)} END")
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return whole_number_sql(text, dtype)
    return cast_number_sql(text, dtype)


def load_workbooks(cells: DataFrame) -> DataFrame:
    """One typed 36-field record per data row (row_no > 1) of sheet 1, plus file_name and row_no."""
    # Stored copies of a cell are equal, and gathering takes the max per field, so
    # copies cannot change a record: no de-duplication pass is needed.
    sheet = cells.where(F.col("sheet_index") == 1)
    field = F.col("value")
    for raw, name in HEADER_ALIASES.items():
        field = F.when(F.col("value") == raw, F.lit(name)).otherwise(field)
    header = sheet.where(F.col("row_no") == 1).select(
        "file_name", "col_no", field.alias("_field")).where(F.col("_field").isin(*RECORD_COLUMNS))
    data = sheet.where(F.col("row_no") > 1)
    # Left join: a row counts even when its cells sit only under unknown headers.
    named = data.join(header, ["file_name", "col_no"], "left")
    gathered = named.groupBy("file_name", "row_no").agg(*[
        F.expr(f"max(CASE WHEN _field = '{name}' THEN {_cell_value_sql(dtype)} END)").alias(name)
        for name, dtype in RECORD_FIELDS
    ])
    return gathered.select("file_name", F.col("row_no").cast("int"), *RECORD_COLUMNS)


def run_workbooks(spark: SparkSession, cells: DataFrame, output_dir: str) -> DataFrame:
    """Load every workbook of the folder and write the records table; returns the written table."""
    return sinks.write_table(load_workbooks(cells), f"{output_dir}/workbook_records")


# ---------------------------------------------------------------- the same results in DuckDB SQL


def _cell_sql(name: str, dtype: T.DataType) -> str:
    text = "CASE WHEN cell_type <> 'e' AND value <> '' THEN value END"
    if isinstance(dtype, T.StringType):
        expr = text
    elif isinstance(dtype, T.DateType):
        expr = (f"CASE WHEN cell_type = 'n' THEN DATE '{SERIAL_EPOCH}' + CAST(floor(TRY_CAST({text} AS DOUBLE)) AS INTEGER) "
                f"ELSE CAST(try_strptime({text}, '%m/%d/%Y') AS DATE) END")
    elif isinstance(dtype, T.IntegerType):
        expr = f"CAST(floor(TRY_CAST({text} AS DOUBLE)) AS INTEGER)"
    elif isinstance(dtype, T.LongType):
        expr = f"CAST(floor(TRY_CAST({text} AS DOUBLE)) AS BIGINT)"
    else:
        expr = f"TRY_CAST({text} AS DOUBLE)"
    return f'max(CASE WHEN h.field = \'{name}\' THEN {expr} END) AS "{name}"'


LOAD_WORKBOOKS_SQL = """
WITH sheet AS (SELECT * FROM workbook_cells WHERE sheet_index = 1),
h AS (
  SELECT file_name, col_no, CASE WHEN value = 'Original DS' THEN 'Original_DS' ELSE value END AS field
  FROM sheet WHERE row_no = 1
)
SELECT d.file_name, CAST(d.row_no AS INTEGER) AS row_no,
""" + ",\n".join("  " + _cell_sql(n, t) for n, t in RECORD_FIELDS) + """
FROM sheet d LEFT JOIN h ON h.file_name = d.file_name AND h.col_no = d.col_no
WHERE d.row_no > 1
GROUP BY d.file_name, d.row_no"""
