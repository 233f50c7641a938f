"""Continuous loading of CSV roster exports as their lines arrive.

Lines are de-duplicated on (file_name, line_no) by Spark's streaming
``dropDuplicates`` (state keyed by the line key), then each micro-batch:

1. records the headers that arrived in it;
2. parses its data lines whose file header is known (this batch or earlier),
   quarantining malformed ones exactly as the batch loader does;
3. parks data lines whose header has not arrived yet;
4. parses the parked lines of earlier batches whose header arrived in it.

Every output of a batch is written once per batch id, so a restart replays an
unfinished batch without repeating or losing rows.  Parked lines wait on
storage, not in streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlens.schema import RECORD_FIELDS
from rosterlens.sources import sinks
from rosterlens.sources.sheets import KEY, data_lines, header_positions, parse_with_headers
from rosterlens.streaming.source import stream_folder, stream_table

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

HEADER_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("_n_fields", T.IntegerType())]
    + [T.StructField(f"_pos_{name}", T.IntegerType()) for name, _ in RECORD_FIELDS]
)

PENDING_SCHEMA = T.StructType(list(LINE_SCHEMA.fields) + [T.StructField("_fields", T.ArrayType(T.StringType()))])

RECORD_OUT_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(name, dtype) for name, dtype in RECORD_FIELDS]
)

QUARANTINE_SCHEMA = T.StructType(list(LINE_SCHEMA.fields) + [T.StructField("reason", T.StringType())])

INGEST_COLUMNS = ["file_name", "line_no", "EmpID", "Employee_Name", "DateofHire", "DateofTermination",
                  "EmploymentStatus", "Department", "PayRate"]


def ingest_batch(batch: DataFrame, batch_id: int, base_dir: str) -> None:
    """Process one micro-batch of new, de-duplicated lines."""
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        new_headers = header_positions(batch)
        sinks.write_batch_once(new_headers, f"{base_dir}/headers", batch_id)
        headers = sinks.read_batches(spark, f"{base_dir}/headers", HEADER_SCHEMA, upto=batch_id)
        known = headers.drop("batch")
        fresh = headers.where(F.col("batch") == batch_id).drop("batch")

        data = data_lines(batch)
        records, bad = parse_with_headers(data, known)
        waiting = data.join(known.select("file_name"), "file_name", "left_anti")
        sinks.write_batch_once(waiting, f"{base_dir}/pending", batch_id)

        parked = sinks.read_batches(spark, f"{base_dir}/pending", PENDING_SCHEMA, upto=batch_id - 1).drop("batch")
        late_records, late_bad = parse_with_headers(parked, fresh)

        sinks.write_batch_once(records.unionByName(late_records), f"{base_dir}/records", batch_id)
        sinks.write_batch_once(bad.unionByName(late_bad), f"{base_dir}/quarantine", batch_id)
    finally:
        batch.unpersist()


def start_sheet_ingest(spark: SparkSession, lines: DataFrame, base_dir: str,
                       available_now: bool = True, processing_time: str | None = None):
    """Start the ingest query over a stream of (file_name, line_no, line); returns the StreamingQuery."""
    writer = (
        lines.dropDuplicates(KEY).writeStream
        .foreachBatch(lambda df, batch_id: ingest_batch(df, batch_id, base_dir))
        .option("checkpointLocation", f"{base_dir}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def ingested_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return sinks.read_batches(spark, f"{base_dir}/records", RECORD_OUT_SCHEMA).drop("batch")


def quarantined_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return sinks.read_batches(spark, f"{base_dir}/quarantine", QUARANTINE_SCHEMA).drop("batch")


def held_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data lines whose file's header hasn't arrived: neither in the records nor in the quarantine.

    A header counts once the batch that brought it has written the records of the lines that waited for it.
    """
    finished = max((int(n.split("=", 1)[1]) for n in sinks.file_names(spark, f"{base_dir}/quarantine")
                    if n.startswith("batch=") and sinks.batch_committed(spark, f"{base_dir}/quarantine", int(n.split("=", 1)[1]))), default=-1)
    headers = sinks.read_batches(spark, f"{base_dir}/headers", HEADER_SCHEMA, upto=finished)
    waiting = sinks.read_batches(spark, f"{base_dir}/pending", PENDING_SCHEMA, upto=finished)
    return waiting.join(headers.select("file_name"), "file_name", "left_anti").select("file_name", "line_no", "line")


def stream_sheet_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ingest every line file available now and return the records written so far."""
    out = output_dir or sinks.default_output_dir(spark)
    base = stream_folder(out, "sheet_ingest", data_dir)
    lines = stream_table(spark, data_dir, "sheet_lines", LINE_SCHEMA)
    start_sheet_ingest(spark, lines, base).awaitTermination()
    return ingested_records(spark, base).select(*INGEST_COLUMNS)
