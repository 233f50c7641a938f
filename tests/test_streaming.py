"""Streaming jobs: out-of-order arrival, restarts, and agreement with the batch jobs."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from rosterlens.operators.clean import clean_employees
from rosterlens.operators.movement import movement_counts
from rosterlens.schema import RECORD_SCHEMA
from rosterlens.sources.records import read_employee_records, read_table
from rosterlens.sources.sheets import load_sheet_exports
from rosterlens.streaming import movement_stream, sheet_stream
from rosterlens.streaming.source import stream_table
from tests.conftest import assert_same_rows


def _drop(df, folder: str, name: str, part: int) -> None:
    """Write ``df`` as one more file of the table folder, with a later modification time."""
    target = f"{folder}/{name}.parquet"
    staged = f"{folder}/_staging_{part}"
    df.coalesce(1).write.parquet(staged)
    os.makedirs(target, exist_ok=True)
    for f in os.listdir(staged):
        if f.endswith(".parquet"):
            dest = f"{target}/part-{part:04d}.parquet"
            os.rename(f"{staged}/{f}", dest)
            stamp = time.time() + part
            os.utime(dest, (stamp, stamp))


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_sheet_ingest_holds_lines_until_their_header(spark, small_dir, scratch):
    lines = read_table(spark, small_dir, "sheet_lines")
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    first_files = F.col("file_name").isin(files[: len(files) // 2])
    # Arrival order: data lines of half the files first, then all headers, then the rest with copies.
    _drop(lines.where(first_files & (F.col("line_no") > 1)), scratch, "sheet_lines", 1)
    _drop(lines.where(F.col("line_no") == 1), scratch, "sheet_lines", 2)
    base = scratch + "/out"
    source = stream_table(spark, scratch, "sheet_lines", sheet_stream.LINE_SCHEMA)
    sheet_stream.start_sheet_ingest(spark, source, base).awaitTermination()
    assert sheet_stream.held_lines(spark, base).count() == 0
    # Stop here and restart later with more files: progress resumes from the checkpoint.
    _drop(lines.where(~first_files & (F.col("line_no") > 1)), scratch, "sheet_lines", 3)
    _drop(lines.where(first_files & (F.col("line_no") < 4)), scratch, "sheet_lines", 4)
    source = stream_table(spark, scratch, "sheet_lines", sheet_stream.LINE_SCHEMA)
    sheet_stream.start_sheet_ingest(spark, source, base).awaitTermination()

    records, bad = load_sheet_exports(lines)
    got = sheet_stream.ingested_records(spark, base).orderBy("file_name", "line_no").toPandas()
    assert_same_rows(got, records.select(list(got.columns)).toPandas())
    got_bad = sheet_stream.quarantined_lines(spark, base).select("file_name", "line_no", "line", "reason").toPandas()
    assert_same_rows(got_bad, bad.toPandas())


def test_every_line_is_in_one_place(spark, scratch):
    """Made-up lines: one file's header comes late, another's never."""
    def lines(*rows):
        return spark.createDataFrame(rows, "file_name string, line_no long, line string")

    def places():
        source = stream_table(spark, scratch, "sheet_lines", sheet_stream.LINE_SCHEMA)
        sheet_stream.start_sheet_ingest(spark, source, base).awaitTermination()
        frames = (sheet_stream.ingested_records(spark, base), sheet_stream.quarantined_lines(spark, base), sheet_stream.held_lines(spark, base))
        return [sorted((r.file_name, r.line_no) for r in df.select("file_name", "line_no").collect()) for df in frames]

    base = scratch + "/out"
    _drop(lines(("late", 2, "7"), ("late", 3, "7,8"), ("never", 2, "1"), ("late", 4, "")), scratch, "sheet_lines", 1)
    assert places() == [[], [], [("late", 2), ("late", 3), ("never", 2)]]
    _drop(lines(("late", 1, "EmpID"), ("never", 3, "2")), scratch, "sheet_lines", 2)
    assert places() == [[("late", 2)], [("late", 3)], [("never", 2), ("never", 3)]]
    _drop(lines(("never", 1, "EmpID"), ("never", 2, "1")), scratch, "sheet_lines", 3)
    assert places() == [[("late", 2), ("never", 2), ("never", 3)], [("late", 3)], []]


def test_sheet_ingest_job_matches_batch(spark, small_dir, scratch):
    got = sheet_stream.stream_sheet_ingest(spark, small_dir, output_dir=scratch).toPandas()
    records, _ = load_sheet_exports(read_table(spark, small_dir, "sheet_lines"))
    assert_same_rows(got, records.select(sheet_stream.INGEST_COLUMNS).toPandas())
    # Running again finds nothing new and repeats nothing.
    again = sheet_stream.stream_sheet_ingest(spark, small_dir, output_dir=scratch).toPandas()
    assert len(again) == len(got)


def test_movement_stream_counts_late_events_once(spark, small_dir, scratch):
    raw = read_employee_records(spark, small_dir)
    # Newest hires first, so that older months keep receiving events in later batches.
    recent = F.col("DateofHire") >= F.lit("2020-01-01").cast("date")
    _drop(raw.where(recent), scratch, "employee_records", 1)
    base = scratch + "/out"
    source = stream_table(spark, scratch, "employee_records", RECORD_SCHEMA)
    movement_stream.start_movement_counts(spark, source, base).awaitTermination()
    _drop(raw.where(~recent | F.col("DateofHire").isNull()), scratch, "employee_records", 2)
    _drop(raw.where(F.col("EmpID") % 7 == 0), scratch, "employee_records", 3)
    source = stream_table(spark, scratch, "employee_records", RECORD_SCHEMA)
    movement_stream.start_movement_counts(spark, source, base).awaitTermination()

    everything = raw.unionByName(raw.where(F.col("EmpID") % 7 == 0))
    expected = movement_counts(clean_employees(everything), "M").toPandas()
    current = movement_stream.current_counts(spark, base + "/updates")
    assert_same_rows(current.select("period", "Metric", "count").toPandas(), expected)
    assert len({f.rsplit("/", 2)[0] for f in current.inputFiles()}) == 1  # only the last batch is read
