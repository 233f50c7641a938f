"""Termination reasons: counts per year and month, and the commonest reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.dates import period_label
from rosterlens.operators.clean import LATEST_YEAR_SQL, WITH_CLEAN_SQL
from rosterlens.operators.cohorts import active_condition, left_in_condition, leavers_in


def _term():
    return F.col("DateofTermination")


def _reason():
    """Termination reason, null read as ``Unknown``."""
    return F.coalesce(F.col("TermReason"), F.lit("Unknown"))


def reason_counts(df: DataFrame, year) -> DataFrame:
    """Termination reasons of the leavers of ``year`` with their counts (present commonest first)."""
    return leavers_in(df, year).groupBy(_reason().alias("reason")).agg(F.count(F.lit(1)).alias("count"))


def reason_counts_by_year(df: DataFrame) -> DataFrame:
    """Reason counts for every termination year."""
    return (
        df.where(_term().isNotNull())
        .groupBy(F.year(_term()).cast("int").alias("year"), _reason().alias("reason"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def reason_month_matrix(df: DataFrame) -> DataFrame:
    """Leavers per calendar month and reason; empty cells have no row."""
    month = F.trunc(_term(), "month")
    counts = (
        df.where(_term().isNotNull())
        .groupBy(month.alias("period"), _reason().alias("reason"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counts.select("period", period_label("period", "M").alias("label"), "reason", "count")


def top_reason_per_year(df: DataFrame) -> DataFrame:
    """Commonest reason of each termination year; ties go to the smallest reason (capitals first).

    An aggregate (``min_by`` over ``(-count, reason)``) rather than a ranking
    window, so no year's rows ever meet in one task.
    """
    counts = reason_counts_by_year(df)
    order = F.struct(-F.col("count"), F.col("reason"))
    return counts.groupBy("year").agg(
        F.min_by("reason", order).alias("reason"),
        F.max("count").alias("count"),
    )


def top_category(df: DataFrame, year) -> DataFrame:
    """Commonest reason among the leavers of ``year`` and commonest marital status of its active staff.

    Both cohorts come from one scan: each record is tagged with the (column,
    value) pairs of the cohorts it belongs to, then counted.
    """
    tags = F.array(
        F.when(left_in_condition(year), F.struct(F.lit("TermReason").alias("column"), F.col("TermReason").alias("value"))),
        F.when(active_condition(year), F.struct(F.lit("MaritalDesc").alias("column"), F.col("MaritalDesc").alias("value"))),
    )
    counts = (
        df.select(F.explode(tags).alias("t")).select("t.column", "t.value")
        .where(F.col("value").isNotNull())
        .groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    )
    order = F.struct(-F.col("count"), F.col("value"))
    return counts.groupBy("column").agg(F.min_by("value", order).alias("value"), F.max("count").alias("count"))


# ---------------------------------------------------------------- the same results in DuckDB SQL

REASON_COUNTS_SQL = WITH_CLEAN_SQL + f"""
SELECT TermReason AS reason, count(*) AS count FROM clean
WHERE year(DateofTermination) = {LATEST_YEAR_SQL} GROUP BY TermReason"""

REASON_COUNTS_BY_YEAR_SQL = WITH_CLEAN_SQL + """
SELECT CAST(year(DateofTermination) AS INTEGER) AS year, TermReason AS reason, count(*) AS count
FROM clean WHERE DateofTermination IS NOT NULL GROUP BY ALL"""

REASON_MONTH_MATRIX_SQL = WITH_CLEAN_SQL + """
SELECT CAST(date_trunc('month', DateofTermination) AS DATE) AS period,
       strftime(DateofTermination, '%b %Y') AS label, TermReason AS reason, count(*) AS count
FROM clean WHERE DateofTermination IS NOT NULL GROUP BY ALL"""

TOP_REASON_PER_YEAR_SQL = WITH_CLEAN_SQL + """,
c AS (
  SELECT CAST(year(DateofTermination) AS INTEGER) AS year, TermReason AS reason, count(*) AS count
  FROM clean WHERE DateofTermination IS NOT NULL GROUP BY ALL
)
SELECT year, reason, count FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY count DESC, reason COLLATE C) AS r FROM c
) WHERE r = 1"""

TOP_CATEGORY_SQL = WITH_CLEAN_SQL + f""",
y AS (SELECT {LATEST_YEAR_SQL} AS y),
cells AS (
  SELECT 'TermReason' AS "column", TermReason AS value FROM clean, y WHERE year(DateofTermination) = y.y
  UNION ALL
  SELECT 'MaritalDesc', MaritalDesc FROM clean, y
  WHERE year(DateofHire) <= y.y AND (DateofTermination IS NULL OR year(DateofTermination) >= y.y)
    AND lower(EmploymentStatus) = 'active'
), counts AS (SELECT "column", value, count(*) AS count FROM cells WHERE value IS NOT NULL GROUP BY ALL)
SELECT "column", value, count FROM (
  SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY count DESC, value COLLATE C) AS r FROM counts
) WHERE r = 1"""
