"""The employee directory: filter, name search, sort, profiles, choice lists and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.measures import age_exact, age_in_year, monthly_pay, tenure_to_date
from rosterlens.functions.rounding import round_half_even
from rosterlens.operators.clean import LATEST_YEAR_SQL, WITH_CLEAN_SQL
from rosterlens.operators.kpi import latest_year_value
from rosterlens.schema import CLEAN_COLUMNS, PROFILE_COLUMNS

# Filter arguments and the clean columns they match exactly.
FILTER_COLUMNS = {
    "status": "EmploymentStatus",
    "department": "Department",
    "position": "Position",
    "manager": "ManagerName",
}

# Choice lists offered by the directory and reason filters.
OPTION_COLUMNS = ("EmploymentStatus", "Department", "Position", "ManagerName")


def filter_attributes(df: DataFrame, status: str | None = None, department: str | None = None,
                      position: str | None = None, manager: str | None = None) -> DataFrame:
    """Exact matches on up to four attributes, combined with AND; None turns a filter off."""
    chosen = {"status": status, "department": department, "position": position, "manager": manager}
    for arg, value in chosen.items():
        if value is not None:
            df = df.where(F.col(FILTER_COLUMNS[arg]) == F.lit(value))
    return df


def search_name(df: DataFrame, pattern: str | None) -> DataFrame:
    """Case-insensitive, Unicode-aware regular-expression search in the name; empty means no filter.

    Null names never match.
    """
    if not pattern:
        return df
    return df.where(F.col("Employee_Name").rlike("(?iU)" + pattern))


def _matching(df, status, department, position, manager, pattern) -> DataFrame:
    return search_name(filter_attributes(df, status, department, position, manager), pattern)


def directory_profiles(df: DataFrame, as_of=None) -> DataFrame:
    """The 18 profile fields as the directory shows them.

    Age: days since birth over 365.25, half-even to 1 decimal.  TenureYears:
    days from hire to termination or ``as_of``, over 365, unrounded.
    MonthlyPay: hourly rate times 160, null pay as 0.
    """
    derived = {
        "Age": age_exact(F.col("DOB"), as_of, 1),
        "TenureYears": tenure_to_date(F.col("DateofHire"), F.col("DateofTermination"), as_of, 365.0),
        "MonthlyPay": monthly_pay(F.col("PayRate")),
    }
    return df.select([derived.get(c, F.col(c)).alias(c) for c in PROFILE_COLUMNS])


def employee_directory(df: DataFrame, status: str | None = None, department: str | None = None,
                       position: str | None = None, manager: str | None = None,
                       pattern: str | None = None, sort_by: str = "EmpID", ascending: bool = True,
                       as_of=None) -> DataFrame:
    """Filtered, searched and sorted directory; ``sort_by`` nulls last, then EmpID ascending.

    The sort key is composite (``sort_by``, EmpID), so the range partitioner
    splits even a value shared by a large share of rows across tasks.
    """
    if sort_by not in PROFILE_COLUMNS:
        raise ValueError(f"sort_by must be one of the profile columns, got {sort_by!r}")
    out = directory_profiles(_matching(df, status, department, position, manager, pattern), as_of)
    key = F.col(sort_by).asc_nulls_last() if ascending else F.col(sort_by).desc_nulls_last()
    order = [key] if sort_by == "EmpID" else [key, F.col("EmpID").asc_nulls_last()]
    return out.orderBy(*order)


def directory_count(df: DataFrame, status: str | None = None, department: str | None = None,
                    position: str | None = None, manager: str | None = None,
                    pattern: str | None = None) -> DataFrame:
    """Number of records the directory filters and search match."""
    return _matching(df, status, department, position, manager, pattern).agg(
        F.count(F.lit(1)).alias("count"))


def filter_options(df: DataFrame, columns: Sequence[str] = OPTION_COLUMNS) -> DataFrame:
    """Distinct non-null values of the filter columns and of the termination year, as text."""
    values = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns]
    values.append(F.struct(F.lit("TermYear").alias("column"),
                           F.year("DateofTermination").cast("string").alias("value")))
    return df.select(F.inline(F.array(*values))).where(F.col("value").isNotNull()).distinct()


def employee_details(df: DataFrame, as_of=None) -> DataFrame:
    """The notebook's 18-field profile: tenure over 365.25 days (2 decimals), pay, age at the latest year."""
    latest = latest_year_value(df)
    derived = {
        "Age": age_in_year(F.col("DOB"), latest),
        "TenureYears": round_half_even(
            tenure_to_date(F.col("DateofHire"), F.col("DateofTermination"), as_of, 365.25), 2),
        "MonthlyPay": monthly_pay(F.col("PayRate")),
    }
    return df.select([derived.get(c, F.col(c)).alias(c) for c in PROFILE_COLUMNS])


PREVIEW_ORDER = ("EmpID", "Employee_Name", "DateofHire", "DateofTermination", "EmploymentStatus", "PayRate")


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` clean records by EmpID (then the other columns, nulls first): a top-k, not a sort."""
    cols = [c for c in CLEAN_COLUMNS if c in df.columns]
    keys = list(PREVIEW_ORDER) + [c for c in cols if c not in PREVIEW_ORDER]
    return df.select(cols).orderBy(*[F.col(c).asc_nulls_first() for c in keys]).limit(n)


# ---------------------------------------------------------------- the same results in DuckDB SQL (default arguments)

EMPLOYEE_DIRECTORY_SQL = WITH_CLEAN_SQL + """
SELECT EmpID, Employee_Name, Position, Department, EmploymentStatus,
       round_even(CAST(current_date - DOB AS DOUBLE) / 365.25 * 10, 0) / 10 AS Age,
       Sex, MaritalDesc, RaceDesc, State,
       CAST(coalesce(DateofTermination, current_date) - DateofHire AS DOUBLE) / 365 AS TenureYears,
       DateofHire, DateofTermination, coalesce(PayRate, 0) * 160 AS MonthlyPay,
       ManagerName, PerformanceScore, EngagementSurvey, EmpSatisfaction
FROM clean ORDER BY EmpID"""

DIRECTORY_COUNT_SQL = "SELECT count(*) AS count FROM employee_records"

FILTER_OPTIONS_SQL = WITH_CLEAN_SQL + """
SELECT DISTINCT "column", value FROM (
  SELECT 'EmploymentStatus' AS "column", EmploymentStatus AS value FROM clean
  UNION ALL SELECT 'Department', Department FROM clean
  UNION ALL SELECT 'Position', Position FROM clean
  UNION ALL SELECT 'ManagerName', ManagerName FROM clean
  UNION ALL SELECT 'TermYear', CAST(year(DateofTermination) AS VARCHAR) FROM clean
) WHERE value IS NOT NULL"""

EMPLOYEE_DETAILS_SQL = WITH_CLEAN_SQL + f"""
SELECT EmpID, Employee_Name, Position, Department, EmploymentStatus,
       CAST({LATEST_YEAR_SQL} - year(DOB) AS INTEGER) AS Age,
       Sex, MaritalDesc, RaceDesc, State,
       round_even(CAST(coalesce(DateofTermination, current_date) - DateofHire AS DOUBLE) / 365.25 * 100, 0) / 100 AS TenureYears,
       DateofHire, DateofTermination, coalesce(PayRate, 0) * 160 AS MonthlyPay,
       ManagerName, PerformanceScore, EngagementSurvey, EmpSatisfaction
FROM clean"""

PREVIEW_ROWS_SQL = WITH_CLEAN_SQL + """
SELECT * FROM clean
ORDER BY EmpID NULLS FIRST, Employee_Name NULLS FIRST, DateofHire NULLS FIRST, DateofTermination NULLS FIRST,
         EmploymentStatus NULLS FIRST, PayRate NULLS FIRST, DOB NULLS FIRST, Sex NULLS FIRST,
         MaritalDesc NULLS FIRST, RaceDesc NULLS FIRST, State NULLS FIRST, TermReason NULLS FIRST,
         Department NULLS FIRST, Position NULLS FIRST, ManagerName NULLS FIRST,
         PerformanceScore NULLS FIRST, EngagementSurvey NULLS FIRST, EmpSatisfaction NULLS FIRST,
         SpecialProjectsCount NULLS FIRST
LIMIT 5"""
