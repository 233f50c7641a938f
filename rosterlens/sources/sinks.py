"""Writing tables without ever deleting: each run writes a fresh folder.

A job writes its output to ``<table>/run=<stamp>-<id>``; Spark's commit
protocol leaves a ``_SUCCESS`` marker only when the whole job committed.
Readers take the newest committed run, so a run stopped half-way is never
seen, and a rerun neither duplicates nor mixes rows.  Nothing is removed;
old runs can be expired by the storage's own retention rules.

``replace_table`` keeps one table instead, which any reader can load by its path:
Spark stages the new files beside it and swaps them in when the whole job has
committed, so a stopped run leaves the earlier table as it was.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTPUT_DIR_CONF = "rosterlens.output.dir"
SUCCESS = "_SUCCESS"


def default_output_dir(spark: SparkSession) -> str:
    """Where jobs write when no folder is given: ``rosterlens.output.dir``, else under ``spark.checkpoint.dir``."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint:
        try:
            checkpoint = spark.sparkContext.getCheckpointDir()
        except Exception:
            checkpoint = None
    if not checkpoint:
        raise ValueError(f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder for job output")
    return checkpoint.rstrip("/") + "/rosterlens"


def new_run_name() -> str:
    return f"run={time.strftime('%Y%m%dT%H%M%S', time.gmtime())}{int(time.time() * 1000) % 1000:03d}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def committed_children(spark: SparkSession, folder: str, prefix: str, marker: str = SUCCESS) -> list[str]:
    """Sub-folders of ``folder`` named ``prefix...`` that hold ``marker`` (by default ``_SUCCESS``), sorted by name."""
    fs, hpath, jvm = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        p = status.getPath()
        if status.isDirectory() and p.getName().startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(p, marker)):
                names.append(p.toString())
    return sorted(names)


def write_run(df: DataFrame, table_dir: str, fmt: str = "parquet", partition_by: str | None = None, **options) -> str:
    """Write ``df`` as a new run of the table, in parts by the column ``partition_by`` if given; returns the run folder."""
    run_dir = f"{table_dir.rstrip('/')}/{new_run_name()}"
    writer = df.write.mode("errorifexists").format(fmt).options(**options)
    (writer.partitionBy(partition_by) if partition_by else writer).save(run_dir)
    return run_dir


def write_csv_run(df: DataFrame, table_dir: str) -> str:
    """A CSV copy with a header that keeps leading and trailing blanks of text."""
    return write_run(df, table_dir, "csv", header="true", escape='"',
                     ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")


def latest_run(spark: SparkSession, table_dir: str) -> str | None:
    runs = committed_children(spark, table_dir, "run=")
    return runs[-1] if runs else None


def read_latest(spark: SparkSession, table_dir: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """The newest committed run of a table."""
    run = latest_run(spark, table_dir)
    if run is None:
        raise FileNotFoundError(f"no committed run under {table_dir}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(run)


def write_table(df: DataFrame, table_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write a new run and return the table read back from it (which also cuts the lineage)."""
    run = write_csv_run(df, table_dir) if fmt == "csv" else write_run(df, table_dir, fmt)
    spark = df.sparkSession
    if fmt == "csv":
        return read_csv(spark, run, df.schema)
    return spark.read.format(fmt).load(run)


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """CSV with a header row; the given schema, or inferred types when none is given. Quoted text may hold line breaks."""
    reader = spark.read.options(header="true", escape='"', multiLine="true", ignoreLeadingWhiteSpace="false",
                                ignoreTrailingWhiteSpace="false")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


# ---------------------------------------------------------------- tables that replace their last run

#: CSV that keeps every text: all fields quoted, quotes doubled, only a line feed outside quotes ends a record.
EXACT_CSV = {"header": "true", "escape": '"', "quoteAll": "true", "lineSep": "\n", "multiLine": "true", "mode": "FAILFAST",
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
#: A CSV file with line breaks in its texts is read by one task, so files are kept short.
CSV_ROWS_PER_FILE = 1_000_000


def file_names(spark: SparkSession, folder: str) -> set[str]:
    """Names of what lies in ``folder``; none if it doesn't exist."""
    fs, hpath, _ = _fs(spark, folder)
    return {s.getPath().getName() for s in fs.listStatus(hpath)} if fs.exists(hpath) else set()


def table_folder(output_dir: str, name: str) -> str:
    """Where ``replace_table`` keeps the table ``name``."""
    return f"{output_dir.rstrip('/')}/table={name}"


def replace_table(df: DataFrame, output_dir: str, name: str, fmt: str = "parquet", **options) -> DataFrame:
    """Write ``df`` as the table ``name`` in place of its last run; returns the table read back.

    The table is one partition of ``output_dir``, and Spark's dynamic overwrite replaces just that partition
    at the job's commit.  DataFrames read from the earlier run can't be used any more.
    """
    spark, folder = df.sparkSession, table_folder(output_dir, name)
    before = file_names(spark, folder)
    writer = df.withColumn("table", F.lit(name)).write.format(fmt).options(**options)
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("table").mode("overwrite").save(output_dir)
    if file_names(spark, folder) == before:  # without rows there was no partition to swap in; each write names its files anew
        df.limit(0).write.format(fmt).options(**options).mode("overwrite").save(folder)
    return spark.read.format(fmt).options(**options).schema(df.schema).load(folder)


def replace_csv(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write ``df`` as CSV in place of its last run; returns what a reader with the same column types gets.

    All texts come back as they were, line breaks, quotes, backslashes and blanks included, but for the empty text:
    an empty field means a missing value.
    """
    return replace_table(df, output_dir, name, "csv", maxRecordsPerFile=str(CSV_ROWS_PER_FILE), **EXACT_CSV)


# ---------------------------------------------------------------- micro-batch output


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def batch_committed(spark: SparkSession, table_dir: str, batch_id: int) -> bool:
    return bool(committed_children(spark, f"{table_dir.rstrip('/')}/batch={batch_id}", "attempt="))


def write_batch_once(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows exactly once.

    A replayed batch whose earlier attempt committed is skipped; an attempt that
    stopped half-way is left behind uncommitted and ignored by readers.
    """
    spark = df.sparkSession
    if batch_committed(spark, table_dir, batch_id):
        return
    target = f"{table_dir.rstrip('/')}/batch={batch_id}/attempt={uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(target)


def committed_batches(spark: SparkSession, table_dir: str, upto: int | None = None) -> list[str]:
    """One committed attempt folder per batch (the first by name), for batches up to ``upto``."""
    fs, hpath, _ = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    paths = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("batch=")):
            continue
        if upto is not None and int(name.split("=", 1)[1]) > upto:
            continue
        attempts = committed_children(spark, status.getPath().toString(), "attempt=")
        if attempts:
            paths.append(attempts[0])
    return sorted(paths)


def read_batches(spark: SparkSession, table_dir: str, schema, upto: int | None = None) -> DataFrame:
    """All committed micro-batches of a table, with their ``batch`` number; empty when there are none."""
    paths = committed_batches(spark, table_dir, upto)
    if not paths:
        empty = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
        return spark.createDataFrame([], empty)
    df = spark.read.schema(schema).parquet(*paths)
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"/batch=(\d+)/", 1).cast("long")
    return df.withColumn("batch", batch)


def read_last_batch(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """The rows of the newest committed micro-batch only; empty when there is none."""
    numbers = sorted((int(n.split("=", 1)[1]) for n in file_names(spark, table_dir) if n.startswith("batch=")), reverse=True)
    for number in numbers:
        attempts = committed_children(spark, f"{table_dir.rstrip('/')}/batch={number}", "attempt=")
        if attempts:
            return spark.read.schema(schema).parquet(attempts[0])
    return spark.createDataFrame([], schema)
