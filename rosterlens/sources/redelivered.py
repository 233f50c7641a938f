"""CSV exports that were delivered again under another name."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.sources.sheets import distinct_lines


def content_hashes() -> list[Column]:
    """Two hashes of a numbered line, to be combined over a file in any order."""
    return [F.xxhash64("line_no", "line"), F.xxhash64("line", F.lit(1), "line_no")]


def redelivered_exports(lines: DataFrame, hashes: Sequence[Column] | None = None) -> DataFrame:
    """One row per file whose numbered lines equal those of a file with a smaller name.

    ``first_file`` is the smallest name of all files with that content.  Files are first compared by a fingerprint, which
    adds up the hashes of their lines in any order; those that agree are then compared line by line with the first of
    them.  Both steps spread a file over many tasks.  Files that only look alike are compared among themselves again.
    """
    rows = distinct_lines(lines)
    hashes = content_hashes() if hashes is None else hashes
    prints = [f"print_{i}" for i in range(len(hashes))]
    files = rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"), *[F.bit_xor(h).alias(p) for h, p in zip(hashes, prints)])
    key, found = ["line_count", *prints], []
    while True:
        alike = files.groupBy(*key).agg(F.min("file_name").alias("first_file"), F.count(F.lit(1)).alias("files")).where("files > 1")
        later = files.join(alike.drop("files"), key).where("file_name != first_file")
        shared = (
            rows.join(later.select("file_name", "first_file"), "file_name")
            .join(rows.withColumnRenamed("file_name", "first_file"), ["first_file", "line_no", "line"])
            .groupBy("file_name").agg(F.count(F.lit(1)).alias("shared"))
        )
        compared = later.join(shared, "file_name", "left").withColumn("same", F.coalesce(F.col("shared") == F.col("line_count"), F.lit(False))).checkpoint()
        found.append(compared.where("same").select("file_name", "first_file", "line_count"))
        files = compared.where("not same").select("file_name", *key)
        if files.isEmpty():
            return reduce(DataFrame.unionByName, found)


# The same result in DuckDB SQL, comparing whole files.
REDELIVERED_EXPORTS_SQL = """
WITH d AS (SELECT DISTINCT file_name, line_no, line FROM sheet_lines),
f AS (SELECT file_name, list({'n': line_no, 'line': line} ORDER BY line_no, line) AS content, count(*) AS line_count FROM d GROUP BY file_name),
g AS (SELECT file_name, min(file_name) OVER (PARTITION BY content) AS first_file, line_count FROM f)
SELECT * FROM g WHERE file_name <> first_file"""
