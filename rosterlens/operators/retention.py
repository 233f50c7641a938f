"""Who stays and who leaves: turnover of groups, retention of each year's hires, and the monthly headcount walk.

Each report first counts the employee records by the few values that it depends on (bands, years, months), in
one scan.  Subtotals, running balances and survival counts are then worked out on those counts, whose number does
not grow with the number of employees.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.functions.dates import period_sequence, period_start
from rosterlens.functions.rounding import percent_of
from rosterlens.operators.clean import LATEST_YEAR_SQL, WITH_CLEAN_SQL
from rosterlens.operators.cohorts import left_in_condition, on_roll_condition
from rosterlens.operators.kpi import latest_year_value

GROUP_COLUMNS = ("Sex", "age_band", "MaritalDesc", "Department")


def turnover_risk_groups(df: DataFrame, year: int) -> DataFrame:
    """Turnover in ``year`` of every group that fixes some of sex, age band, marital status and department.

    A null in one of these columns means all values; a record that lacks a value counts only in the groups that
    leave its column open.  ``age_band`` is the first age of a band of five years.
    """
    people = df.where(on_roll_condition(year) | left_in_condition(year)).withColumn(
        "age_band", (F.floor((F.lit(year) - F.year("DOB")) / 5) * 5).cast("int"))
    counted = people.groupBy(*GROUP_COLUMNS).agg(
        F.count_if(on_roll_condition(year)).alias("on_roll"), F.count_if(left_in_condition(year)).alias("leavers"))
    groups = counted.cube(*GROUP_COLUMNS).agg(
        F.sum("on_roll").alias("on_roll"), F.sum("leavers").alias("leavers"), *[F.grouping(c).alias(f"all_{c}") for c in GROUP_COLUMNS])
    for c in GROUP_COLUMNS:  # a null that isn't "all values" is a missing one
        groups = groups.where((F.col(f"all_{c}") == 1) | F.col(c).isNotNull())
    return groups.where("on_roll > 0 or leavers > 0").select(
        *GROUP_COLUMNS, "on_roll", "leavers", percent_of(F.col("leavers"), F.col("on_roll")).alias("turnover_rate"))


def default_retention_date(df: DataFrame) -> dt.date | None:
    """The end of the year before the latest event year; None without any event."""
    year = latest_year_value(df)
    return None if year is None else dt.date(year - 1, 12, 31)


def retention_curves(df: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Of each year's hires, how many could have served 1, 2, 3 ... years by ``as_of``, and how many did.

    A span of days reaches n years when it has at least n * 365.25 days.  Each record has two numbers of whole
    years, those it could have served and those it did; a record counts once under each smaller number.
    """

    def whole_years(days):
        return F.floor(days * 4 / 1461).cast("int")

    possible = whole_years(F.datediff(F.lit(as_of).cast("date"), "DateofHire"))
    served = F.coalesce(whole_years(F.datediff("DateofTermination", "DateofHire")), possible)
    spans = (
        df.select(F.year("DateofHire").alias("hire_year"), possible.alias("possible"), F.least(served, possible).alias("served"))
        .where("possible >= 1").groupBy("hire_year", "possible", "served").agg(F.count(F.lit(1)).alias("n"))
    )
    years = spans.select("*", F.explode(F.sequence(F.lit(1), "possible")).alias("years_served"))
    curves = years.groupBy("hire_year", "years_served").agg(
        F.sum("n").alias("eligible"), F.sum(F.when(F.col("served") >= F.col("years_served"), F.col("n")).otherwise(0)).alias("retained"))
    return curves.select("*", percent_of(F.col("retained"), F.col("eligible")).alias("retention_rate"))


def headcount_bridge(df: DataFrame) -> DataFrame:
    """Opening staff, hires, exits and closing staff of each department in every month from the first event to the last.

    Only records with a hire date and a department count, but the months are those of all events.  Months without
    movement are filled in from a map of each department's few hundred counted months.
    """
    listed = F.col("DateofHire").isNotNull()
    moves = F.array(
        F.struct(period_start("DateofHire", "M").alias("period"), F.lit(1).alias("hires"), F.lit(0).alias("exits")),
        F.struct(period_start("DateofTermination", "M").alias("period"), F.lit(0).alias("hires"), F.lit(1).alias("exits")),
    )
    months = (
        df.select(F.when(listed, F.col("Department")).alias("Department"), F.inline(moves))
        .where("period is not null").groupBy("Department", "period").agg(F.sum("hires").alias("hires"), F.sum("exits").alias("exits"))
    )
    whole = Window.partitionBy()  # over counted months, never over employees
    months = months.withColumns({"first": F.min("period").over(whole), "last": F.max("period").over(whole)})
    departments = months.where("Department is not null").groupBy("Department", "first", "last").agg(
        F.map_from_entries(F.collect_list(F.struct("period", F.struct("hires", "exits")))).alias("moves"))
    grid = departments.select("Department", "moves", F.explode(period_sequence(F.col("first"), F.col("last"), "M")).alias("period"))
    move = F.try_element_at("moves", F.col("period"))
    grid = grid.select("Department", "period", *[F.coalesce(move[c], F.lit(0)).alias(c) for c in ("hires", "exits")])
    closing = F.sum(F.col("hires") - F.col("exits")).over(Window.partitionBy("Department").orderBy("period"))
    grid = grid.withColumn("closing", closing)
    return grid.select("Department", "period", (F.col("closing") - F.col("hires") + F.col("exits")).alias("opening"), "hires", "exits", "closing")


# ---------------------------------------------------------------- the same results in DuckDB SQL


TURNOVER_RISK_GROUPS_SQL = WITH_CLEAN_SQL + f""", y AS (SELECT {LATEST_YEAR_SQL} AS y),
p AS (
  SELECT Sex, CAST(floor((y - year(DOB)) / 5) * 5 AS INTEGER) AS age_band, MaritalDesc, Department,
         coalesce(year(DateofHire) <= y AND (DateofTermination IS NULL OR year(DateofTermination) >= y), false) AS staff,
         coalesce(year(DateofTermination) = y, false) AS leaver
  FROM clean, y
), g AS (
  SELECT Sex, age_band, MaritalDesc, Department, count(*) FILTER (WHERE staff) AS on_roll, count(*) FILTER (WHERE leaver) AS leavers,
         grouping(Sex) AS a, grouping(age_band) AS b, grouping(MaritalDesc) AS c, grouping(Department) AS d
  FROM p WHERE staff OR leaver GROUP BY CUBE (Sex, age_band, MaritalDesc, Department)
)
SELECT Sex, age_band, MaritalDesc, Department, on_roll, leavers,
       CASE WHEN on_roll = 0 THEN 0 ELSE round_even(leavers * 100.0::DOUBLE / on_roll * 100, 0) / 100 END AS turnover_rate
FROM g
WHERE on_roll + leavers > 0 AND (a = 1 OR Sex IS NOT NULL) AND (b = 1 OR age_band IS NOT NULL)
  AND (c = 1 OR MaritalDesc IS NOT NULL) AND (d = 1 OR Department IS NOT NULL)"""

RETENTION_CURVES_SQL = WITH_CLEAN_SQL + f""", s AS (
  SELECT CAST(year(DateofHire) AS INTEGER) AS hire_year, make_date({LATEST_YEAR_SQL} - 1, 12, 31) - DateofHire AS possible,
         CASE WHEN DateofTermination IS NULL THEN 1000000 ELSE DateofTermination - DateofHire END AS served
  FROM clean WHERE DateofHire IS NOT NULL
), r AS (
  SELECT hire_year, CAST(n AS INTEGER) AS years_served, count(*) AS eligible, count(*) FILTER (WHERE served >= n * 365.25) AS retained
  FROM s, range(1, 200) t(n) WHERE possible >= n * 365.25 GROUP BY ALL
)
SELECT *, round_even(retained * 100.0::DOUBLE / eligible * 100, 0) / 100 AS retention_rate FROM r"""

HEADCOUNT_BRIDGE_SQL = WITH_CLEAN_SQL + """, e AS (
  SELECT unnest([DateofHire, DateofTermination]) AS d FROM clean
), months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(d)), date_trunc('month', max(d)), INTERVAL 1 MONTH)) AS DATE) AS period FROM e
), staff AS (SELECT * FROM clean WHERE DateofHire IS NOT NULL AND Department IS NOT NULL
), m AS (
  SELECT Department, period, count(*) FILTER (WHERE date_trunc('month', DateofHire) = period) AS hires,
         count(*) FILTER (WHERE date_trunc('month', DateofTermination) = period) AS exits
  FROM staff, months GROUP BY ALL
)
SELECT Department, period, CAST(sum(hires - exits) OVER w - hires + exits AS BIGINT) AS opening, hires, exits,
       CAST(sum(hires - exits) OVER w AS BIGINT) AS closing
FROM m WINDOW w AS (PARTITION BY Department ORDER BY period)"""
