"""Cohort predicates and filters.

Year tests are written as date bounds (``DateofHire <= 31 Dec``) rather than
``year(DateofHire) <= Y`` so that, for a literal year, Catalyst folds the bounds
to constants and pushes them into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.measures import as_int
from rosterlens.operators.clean import LATEST_YEAR_SQL, WITH_CLEAN_SQL


def _hire():
    return F.col("DateofHire")


def _term():
    return F.col("DateofTermination")

COHORTS = ("active", "leavers", "confirmed_leavers")


def year_start(year) -> Column:
    return F.make_date(as_int(year), F.lit(1), F.lit(1))


def year_stop(year) -> Column:
    return F.make_date(as_int(year), F.lit(12), F.lit(31))


def on_roll_condition(year) -> Column:
    """Employed at any time in ``year``: hired by its end, not terminated before its start.

    Status is ignored and a null hire date never qualifies.
    """
    return (_hire() <= year_stop(year)) & (_term().isNull() | (_term() >= year_start(year)))


def status_is_active(status: Column | None = None) -> Column:
    """Lower-cased status is exactly ``active``; nothing is trimmed, null fails."""
    status = F.col("EmploymentStatus") if status is None else status
    return F.coalesce(F.lower(status) == F.lit("active"), F.lit(False))


def active_condition(year) -> Column:
    return on_roll_condition(year) & status_is_active()


def left_in_condition(year) -> Column:
    """Termination date falls in ``year``, whatever the status or hire date."""
    return _term().between(year_start(year), year_stop(year))


def confirmed_left_condition(year) -> Column:
    """Left in ``year`` and status not active (ignoring case); a null status passes."""
    return left_in_condition(year) & ~status_is_active()


def on_roll(df: DataFrame, year) -> DataFrame:
    return df.filter(on_roll_condition(year))


def active_in(df: DataFrame, year) -> DataFrame:
    return df.filter(active_condition(year))


def leavers_in(df: DataFrame, year) -> DataFrame:
    return df.filter(left_in_condition(year))


def confirmed_leavers_in(df: DataFrame, year) -> DataFrame:
    return df.filter(confirmed_left_condition(year))


def ever_left(df: DataFrame) -> DataFrame:
    return df.filter(_term().isNotNull())


def cohort(df: DataFrame, year, name: str) -> DataFrame:
    """The named cohort of ``year``: ``active``, ``leavers`` or ``confirmed_leavers``."""
    if name == "active":
        return active_in(df, year)
    if name == "leavers":
        return leavers_in(df, year)
    if name == "confirmed_leavers":
        return confirmed_leavers_in(df, year)
    raise ValueError(f"cohort must be one of {COHORTS}, got {name!r}")


def ever_left_count(df: DataFrame) -> DataFrame:
    """One row: records with a termination date and records without one."""
    return df.agg(
        F.count_if(_term().isNotNull()).alias("left"),
        F.count_if(_term().isNull()).alias("still_employed"),
    )


def member_columns(df: DataFrame, *extra: str) -> DataFrame:
    return df.select("EmpID", "DateofHire", "DateofTermination", "EmploymentStatus", *extra)


# ---------------------------------------------------------------- the same results in DuckDB SQL (latest event year)

_MEMBERS_SQL = WITH_CLEAN_SQL + f"""
SELECT EmpID, DateofHire, DateofTermination, EmploymentStatus{{extra}} FROM clean, (SELECT {LATEST_YEAR_SQL} AS y) t
WHERE {{where}}"""

_ROLL = "year(DateofHire) <= t.y AND (DateofTermination IS NULL OR year(DateofTermination) >= t.y)"

ON_ROLL_MEMBERS_SQL = _MEMBERS_SQL.format(extra="", where=_ROLL)
ACTIVE_MEMBERS_SQL = _MEMBERS_SQL.format(extra="", where=_ROLL + " AND lower(EmploymentStatus) = 'active'")
LEAVER_MEMBERS_SQL = _MEMBERS_SQL.format(extra=", TermReason", where="year(DateofTermination) = t.y")
CONFIRMED_LEAVER_MEMBERS_SQL = _MEMBERS_SQL.format(
    extra="", where="year(DateofTermination) = t.y AND lower(EmploymentStatus) IS DISTINCT FROM 'active'")

EVER_LEFT_COUNT_SQL = """
SELECT count(DateofTermination) AS "left", count(*) - count(DateofTermination) AS still_employed
FROM employee_records"""
