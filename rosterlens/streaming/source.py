"""Reading a stored table as a file stream."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from rosterlens.sources import sinks
from rosterlens.sources.records import table_path


def stream_table(spark: SparkSession, data_dir: str, name: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """The table ``name`` under ``data_dir`` as a stream of its files, with a declared schema.

    A table stored as a folder streams its files; a table stored as one file is
    picked out of its folder with a glob filter (a stream source must be a folder).
    A micro-batch takes all files that have arrived unless files_per_trigger limits them.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if sinks.is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


# Version of the streaming jobs' stored layout (state schema and output tables).  It is
# part of every stream's folder, so a job whose plan changes starts from a fresh
# checkpoint instead of failing on an incompatible one.
LAYOUT_VERSION = 2


def stream_folder(output_dir: str, job: str, data_dir: str) -> str:
    """Where one streaming job keeps its checkpoint and outputs for one source folder."""
    return f"{output_dir}/streams/v{LAYOUT_VERSION}/{job}/{source_key(data_dir)}"


def source_key(path: str) -> str:
    """A short stable name for a source folder, to keep each source's progress apart."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]
