"""Department headcount, project load, workload and turnover.

Departments are compared exactly (trailing blanks make a separate department)
and null departments are dropped.  All group-bys aggregate partially before the
shuffle, so a department holding a large share of rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.rounding import round_half_even
from rosterlens.operators.clean import LATEST_YEAR_SQL, WITH_CLEAN_SQL
from rosterlens.operators.cohorts import active_in


def _dept():
    return F.col("Department")


def department_headcount(df: DataFrame, year) -> DataFrame:
    """Active headcount per department in ``year`` (present smallest first)."""
    return active_in(df, year).where(_dept().isNotNull()).groupBy("Department").agg(
        F.count(F.lit(1)).alias("count"))


def department_projects(df: DataFrame, year) -> DataFrame:
    """Special projects of each department's active staff in ``year``; all-null sums to 0."""
    return active_in(df, year).where(_dept().isNotNull()).groupBy("Department").agg(
        F.coalesce(F.sum("SpecialProjectsCount"), F.lit(0)).cast("long").alias("projects"))


def department_workload(df: DataFrame) -> DataFrame:
    """Mean special-project count per department over all records, leavers included."""
    return df.where(_dept().isNotNull()).groupBy("Department").agg(
        F.avg("SpecialProjectsCount").alias("avg_workload"))


def _turnover_aggs():
    total = F.count(F.lit(1))
    leavers = F.count("DateofTermination")
    rate = round_half_even(leavers * F.lit(100.0) / total, 2)
    return total.alias("total"), leavers.alias("leavers"), rate.alias("turnover_rate")


def department_turnover(df: DataFrame) -> DataFrame:
    """All-time leavers over all-time records per department, in percent to 2 decimals."""
    return df.where(_dept().isNotNull()).groupBy("Department").agg(*_turnover_aggs())


def workload_vs_turnover(df: DataFrame) -> DataFrame:
    """Department workload beside department turnover.

    Both share the department key and the same rows, so the join of the two
    reports folds into one aggregation.
    """
    return df.where(_dept().isNotNull()).groupBy("Department").agg(
        F.avg("SpecialProjectsCount").alias("avg_workload"), *_turnover_aggs())


def manager_headcount(df: DataFrame, year) -> DataFrame:
    """Active staff of ``year`` per manager (missing managers read ``No Manager``), with their share in percent.

    One manager may lead a large share of all staff; the count aggregates
    map-side, so that manager's rows never meet in one task.  The total is
    an aggregate of these counts, whose one row is joined to each manager.
    """
    counts = active_in(df, year).groupBy(F.coalesce(F.col("ManagerName"), F.lit("No Manager")).alias("ManagerName")).agg(
        F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count").alias("_total"))  # a single row
    return counts.crossJoin(F.broadcast(total)).select(
        "ManagerName", "count", (F.col("count") * F.lit(100.0) / F.col("_total")).alias("percent"))


def department_extremes(df: DataFrame, year) -> DataFrame:
    """Departments with the highest and lowest active headcount and project load in ``year``.

    Ties go to the smallest department name; no rows for an empty active cohort.
    """
    per_dept = active_in(df, year).where(_dept().isNotNull()).groupBy("Department").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.coalesce(F.sum("SpecialProjectsCount"), F.lit(0)).cast("long").alias("projects"),
    )
    d = F.col("Department")
    aggs = []
    for measure in ("headcount", "projects"):
        v = F.col(measure)
        aggs += [
            F.struct(F.lit(measure).alias("measure"), F.lit("highest").alias("extreme"),
                     F.min_by(d, F.struct(-v, d)).alias("Department"), F.max(v).alias("value")),
            F.struct(F.lit(measure).alias("measure"), F.lit("lowest").alias("extreme"),
                     F.min_by(d, F.struct(v, d)).alias("Department"), F.min(v).alias("value")),
        ]
    picked = per_dept.agg(F.array(*aggs).alias("rows")).select(F.inline("rows"))
    return picked.where(F.col("Department").isNotNull()).select(
        "measure", "extreme", "Department", F.col("value").cast("long"))


# ---------------------------------------------------------------- the same results in DuckDB SQL

_ACTIVE_SQL = WITH_CLEAN_SQL + f""",
active AS (
  SELECT c.* FROM clean c, (SELECT {LATEST_YEAR_SQL} AS y) t
  WHERE year(DateofHire) <= t.y AND (DateofTermination IS NULL OR year(DateofTermination) >= t.y)
    AND lower(EmploymentStatus) = 'active'
)
"""

DEPARTMENT_HEADCOUNT_SQL = _ACTIVE_SQL + """
SELECT Department, count(*) AS count FROM active WHERE Department IS NOT NULL GROUP BY Department"""

DEPARTMENT_PROJECTS_SQL = _ACTIVE_SQL + """
SELECT Department, CAST(coalesce(sum(SpecialProjectsCount), 0) AS BIGINT) AS projects
FROM active WHERE Department IS NOT NULL GROUP BY Department"""

DEPARTMENT_WORKLOAD_SQL = WITH_CLEAN_SQL + """
SELECT Department, avg(SpecialProjectsCount) AS avg_workload FROM clean
WHERE Department IS NOT NULL GROUP BY Department"""

DEPARTMENT_TURNOVER_SQL = WITH_CLEAN_SQL + """,
t AS (
  SELECT Department, count(*) AS total, count(DateofTermination) AS leavers
  FROM clean WHERE Department IS NOT NULL GROUP BY Department
)
SELECT Department, total, leavers, round_even(CAST(leavers AS DOUBLE) * 100 / total * 100, 0) / 100 AS turnover_rate
FROM t"""

WORKLOAD_VS_TURNOVER_SQL = WITH_CLEAN_SQL + """,
w AS (SELECT Department, avg(SpecialProjectsCount) AS avg_workload FROM clean
      WHERE Department IS NOT NULL GROUP BY Department),
t AS (SELECT Department, count(*) AS total, count(DateofTermination) AS leavers
      FROM clean WHERE Department IS NOT NULL GROUP BY Department)
SELECT w.Department, w.avg_workload, t.total, t.leavers,
       round_even(CAST(t.leavers AS DOUBLE) * 100 / t.total * 100, 0) / 100 AS turnover_rate
FROM w JOIN t ON w.Department = t.Department"""

MANAGER_HEADCOUNT_SQL = _ACTIVE_SQL + """
SELECT ManagerName, count(*) AS count, count(*) * 100.0 / sum(count(*)) OVER () AS percent
FROM active GROUP BY ManagerName"""

DEPARTMENT_EXTREMES_SQL = _ACTIVE_SQL + """,
d AS (
  SELECT Department, count(*) AS headcount, CAST(coalesce(sum(SpecialProjectsCount), 0) AS BIGINT) AS projects
  FROM active WHERE Department IS NOT NULL GROUP BY Department
), long AS (
  SELECT Department, 'headcount' AS measure, headcount AS value FROM d
  UNION ALL SELECT Department, 'projects', projects FROM d
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY measure ORDER BY value DESC, Department COLLATE C) AS hi,
            row_number() OVER (PARTITION BY measure ORDER BY value, Department COLLATE C) AS lo
  FROM long
)
SELECT measure, 'highest' AS extreme, Department, value FROM ranked WHERE hi = 1
UNION ALL
SELECT measure, 'lowest', Department, value FROM ranked WHERE lo = 1"""
