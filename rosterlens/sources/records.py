"""Reading the main employee export and other stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlens.schema import RECORD_FIELDS


def table_path(data_dir: str, name: str) -> str:
    """Location of the stored table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table."""
    return spark.read.parquet(table_path(data_dir, name))


def conform_records(df: DataFrame) -> DataFrame:
    """Project onto the 36-field record layout with its declared types.

    Only fields stored with another type are cast, so Parquet column pruning
    and filter pushdown still reach the scan.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    if all(stored.get(name) == dtype for name, dtype in RECORD_FIELDS):
        return df.select(*[name for name, _ in RECORD_FIELDS])
    return df.select([F.col(name) if stored.get(name) == dtype else F.col(name).cast(dtype).alias(name)
                      for name, dtype in RECORD_FIELDS])


def nan_fields_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every double column."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            out.append(F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(out)


def read_employee_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main workbook export: one row per employee record in the 36-field layout."""
    return conform_records(read_table(spark, data_dir, "employee_records"))
