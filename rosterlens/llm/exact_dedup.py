"""Exact duplicates, found by merging groups step by step so that no group meets in one task.

Rows with equal content are first combined within each task and salt, then the winners of all
salts are combined. Both steps group by the content itself beside its digest, so texts count as equal
only when they are. A group that holds a third of all rows is spread over all salts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlens.llm.batches import without

#: Runs of white space other than one plain space, which stays as it is.
SPACE_RUNS = r"\x20?[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
RESULT = ["keep_id", "group_size", "kept", "text_sha256"]


def squeezed(text: Column) -> Column:
    """The text with each run of white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUNS, " ")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16) -> DataFrame:
    """docs with keep_id, group_size, kept and text_sha256.

    Rows are copies when their texts are equal after each run of white space becomes one
    space; a null text counts as empty. keep_id is the smallest id of the copies, and that
    row is kept; of rows that repeat this id too, one is kept. Null ids come after all
    others: keep_id is null only where all copies lack an id. Input columns named like a
    result column are replaced.
    """
    rows = without(docs, RESULT)
    text = squeezed(F.col(text_col))
    rows = rows.withColumns({"text_sha256": F.sha2(text, 256), "__check": F.xxhash64(text), "__salt": F.expr(f"int(pmod(xxhash64(`{id_col}`), {salts}))")})
    key = ["text_sha256", "__check"]

    salted = (
        rows.withColumn("__content", text)
        .groupBy(*key, "__salt", "__content")
        .agg(F.min(id_col).alias("__id"), F.count(F.lit(1)).alias("__n"))
    )
    groups = (
        salted.groupBy(*key, "__content")
        .agg(F.min("__id").alias("keep_id"), F.sum("__n").alias("group_size"), F.bit_or(F.expr("shiftleft(1L, __salt)")).alias("__salts"))
        .select(*key, F.explode(F.expr(f"filter(sequence(0, {salts - 1}), s -> getbit(__salts, s) = 1)")).alias("__salt"), "keep_id", "group_size")
    )
    first = F.row_number().over(Window.partitionBy(*key, "__salt", id_col).orderBy(id_col)) == 1
    return (
        rows.join(groups, [*key, "__salt"])
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id")) & first)
        .select(*[f"`{c}`" for c in without(docs, RESULT).columns], *RESULT)
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy that stays, the size of its group and whether it stays itself."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return mark_copies(docs).select("doc_id", *RESULT)


EXACT_COPIES_SQL = r"""
WITH d AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept, text_sha256
FROM d WINDOW g AS (PARTITION BY text_sha256)
"""
