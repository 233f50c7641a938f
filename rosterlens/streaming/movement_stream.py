"""Running monthly hiring and exit counts over employee records arriving as a stream.

Each arriving record is cleaned and turned into its movement events; a
stateful aggregation keeps one running count per (month, metric).  There is
no watermark: events may arrive arbitrarily late and none is dropped.  The
state holds one row per month and metric, so it is bounded by the calendar,
not by the data.  Each micro-batch writes all counts, once per batch id (a
replayed batch is skipped), and the current table is what the latest batch
wrote.  So a restart from the checkpoint neither loses nor double counts
anything, and reading the result costs the same after any number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlens.functions.dates import period_start
from rosterlens.operators.clean import clean_employees
from rosterlens.operators.movement import movement_events
from rosterlens.schema import RECORD_SCHEMA
from rosterlens.sources import sinks
from rosterlens.streaming.source import stream_folder, stream_table

COUNT_SCHEMA = T.StructType([
    T.StructField("period", T.DateType()),
    T.StructField("Metric", T.StringType()),
    T.StructField("count", T.LongType()),
])


def running_movement_counts(records: DataFrame, grain: str = "M") -> DataFrame:
    """Streaming (or batch) counts of movement events per period and metric."""
    events = movement_events(clean_employees(records))
    return events.groupBy(period_start("EventDate", grain).alias("period"), "Metric").agg(
        F.count(F.lit(1)).alias("count"))


def current_counts(spark: SparkSession, updates_dir: str) -> DataFrame:
    """The result table: all counts as of the latest batch."""
    return sinks.read_last_batch(spark, updates_dir, COUNT_SCHEMA)


def start_movement_counts(spark: SparkSession, records: DataFrame, base_dir: str, grain: str = "M",
                          available_now: bool = True, processing_time: str | None = None):
    """Start the query; returns the StreamingQuery.  Progress lives in ``base_dir/checkpoint``."""
    updates_dir = f"{base_dir}/updates"

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch_once(batch.select("period", "Metric", F.col("count").cast("long")), updates_dir, batch_id)

    writer = (
        running_movement_counts(records, grain).writeStream
        .outputMode("complete")
        .foreachBatch(write_counts)
        .option("checkpointLocation", f"{base_dir}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def stream_movement_counts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Process every record file available now, then return the current monthly counts."""
    out = output_dir or sinks.default_output_dir(spark)
    base = stream_folder(out, "movement_counts", data_dir)
    records = stream_table(spark, data_dir, "employee_records", RECORD_SCHEMA)
    query = start_movement_counts(spark, records, base)
    query.awaitTermination()
    return current_counts(spark, f"{base}/updates")
