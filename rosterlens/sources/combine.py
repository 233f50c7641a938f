"""One raw employee table from the main export, the CSV exports and the workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.schema import RECORD_COLUMNS
from rosterlens.sources import sinks
from rosterlens.sources.records import conform_records, nan_fields_to_null

SOURCES = ("records", "sheet", "workbook")


def combine_record_sources(records: DataFrame, sheet_records: DataFrame, workbook_records: DataFrame) -> DataFrame:
    """Union of all rows of the three sources in the record layout, tagged with ``source``.

    Nothing is removed or merged; NaN in double fields becomes null.
    """
    parts = [
        nan_fields_to_null(conform_records(df)).select(F.lit(name).alias("source"), *RECORD_COLUMNS)
        for name, df in zip(SOURCES, (records, sheet_records, workbook_records))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def run_combine(spark: SparkSession, records: DataFrame, sheet_records: DataFrame,
                workbook_records: DataFrame, output_dir: str) -> DataFrame:
    """Write the combined raw table; returns it read back."""
    combined = combine_record_sources(records, sheet_records, workbook_records)
    return sinks.write_table(combined, f"{output_dir}/combined_records")
