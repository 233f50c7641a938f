"""One master record per employee, and the fields on which the employee's records disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.schema import RECORD_COLUMNS

ID = "EmpID"
FIELDS = [c for c in RECORD_COLUMNS if c != ID]
#: Employee numbers are hashed to so many bits, at most 32 MB, in bitmaps of 32,768 bits each.
BITS, BITMAP_BITS = 1 << 28, 1 << 15


def split_by_marks(known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose employee number surely occurs once, and the others.

    Only the numbers are shuffled. Those that occur more than once mark their bit, and the marks are sent to all rows. A few
    numbers that occur once share a bit with a marked one; they count among the others.
    """

    def place(number):
        return F.pmod(F.xxhash64(number), F.lit(BITS))

    shared = known.groupBy(ID).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(place(ID).alias("place"))
    marks = F.broadcast(
        shared.groupBy(F.expr(f"place div {BITMAP_BITS}").alias("part")).agg(F.bitmap_construct_agg(F.col("place") % BITMAP_BITS).alias("bitmap")))
    bit = place(ID) % BITMAP_BITS
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = (F.floor(place(ID) / BITMAP_BITS) == F.col("part")) & (F.getbit(byte, (bit % 8).cast("int")) == 1)
    return known.join(marks, marked, "left_anti"), known.join(marks, marked, "left_semi")


def employee_master(combined: DataFrame) -> DataFrame:
    """One row per non-null EmpID of the combined record table.

    A field holds the value that all non-null occurrences share; where they differ it is null and the field is
    listed in ``conflicts``.  Most employees have one record, which is its own master record and is not shuffled.  The
    others are compared by the smallest and largest value of each field, in any order; a number shared by many rows is
    combined before the shuffle.
    """
    once, others = split_by_marks(combined.where(F.col(ID).isNotNull()))
    alone = once.select(
        ID, F.lit(1).cast("long").alias("records"), F.array("source").alias("sources"), F.array().cast("array<string>").alias("conflicts"), *FIELDS)
    bounds = [f(c).alias(f"{side}_{c}") for c in FIELDS for side, f in (("min", F.min), ("max", F.max))]
    grouped = others.groupBy(ID).agg(
        F.count(F.lit(1)).alias("records"), F.array_sort(F.collect_set("source")).alias("sources"), *bounds)

    def differs(c):
        return F.col(f"min_{c}") != F.col(f"max_{c}")

    conflicts = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in sorted(FIELDS)]))
    agreed = [F.when(~differs(c), F.col(f"min_{c}")).alias(c) for c in FIELDS]
    return alone.unionByName(grouped.select(ID, "records", "sources", conflicts.alias("conflicts"), *agreed))


def records_without_id(combined: DataFrame) -> DataFrame:
    """The records that belong to no employee."""
    return combined.where(F.col(ID).isNull())


# The same result in DuckDB SQL over a view ``combined_records``.
EMPLOYEE_MASTER_SQL = f"""
SELECT EmpID, count(*) AS records, list_sort(list(DISTINCT source)) AS sources,
       list_filter([{', '.join(f"CASE WHEN count(DISTINCT {c}) > 1 THEN '{c}' END" for c in sorted(FIELDS))}],
                   lambda x: x IS NOT NULL) AS conflicts,
       {', '.join(f"CASE WHEN count(DISTINCT {c}) = 1 THEN min({c}) END AS {c}" for c in FIELDS)}
FROM combined_records WHERE EmpID IS NOT NULL GROUP BY EmpID"""
