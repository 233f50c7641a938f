"""Per-employee derived measures: event years, tenure, monthly pay and age."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.measures import age_in_year as age_expr
from rosterlens.functions.measures import monthly_pay, tenure_at_year_end as tenure_end_expr, tenure_to_date
from rosterlens.operators.clean import LATEST_YEAR_SQL, WITH_CLEAN_SQL


def _hire():
    return F.col("DateofHire")


def _term():
    return F.col("DateofTermination")


def derive_employee_measures(df: DataFrame, as_of=None) -> DataFrame:
    """The dashboard's derivations: hire and termination years, tenure to date (365-day years), monthly pay."""
    return df.select(
        "EmpID", "DateofHire", "DateofTermination", "PayRate",
        F.year(_hire()).cast("int").alias("HireYear"),
        F.year(_term()).cast("int").alias("TermYear"),
        tenure_to_date(_hire(), _term(), as_of, 365.0).alias("TenureYears"),
        monthly_pay(F.col("PayRate")).alias("MonthlyPay"),
    )


def tenure_at_year_end(df: DataFrame, year) -> DataFrame:
    """Tenure in years (365.25 days) at the end of ``year``, or at termination if earlier; unrounded."""
    return df.select("EmpID", tenure_end_expr(_hire(), _term(), year).alias("TenureYears"))


def age_in_year(df: DataFrame, year) -> DataFrame:
    """Age in ``year`` by birth year only."""
    return df.select("EmpID", age_expr(F.col("DOB"), year).alias("Age"))


# ---------------------------------------------------------------- the same results in DuckDB SQL

DERIVE_EMPLOYEE_MEASURES_SQL = WITH_CLEAN_SQL + """
SELECT EmpID, DateofHire, DateofTermination, PayRate,
       CAST(year(DateofHire) AS INTEGER) AS HireYear, CAST(year(DateofTermination) AS INTEGER) AS TermYear,
       CAST(coalesce(DateofTermination, current_date) - DateofHire AS DOUBLE) / 365 AS TenureYears,
       coalesce(PayRate, 0) * 160 AS MonthlyPay
FROM clean"""

TENURE_AT_YEAR_END_SQL = WITH_CLEAN_SQL + f""",
y AS (SELECT {LATEST_YEAR_SQL} AS y)
SELECT EmpID, CAST(least(make_date(y.y, 12, 31), coalesce(DateofTermination, make_date(y.y, 12, 31))) - DateofHire AS DOUBLE)
       / 365.25 AS TenureYears
FROM clean, y"""

AGE_IN_YEAR_SQL = WITH_CLEAN_SQL + f"""
SELECT EmpID, CAST({LATEST_YEAR_SQL} - year(DOB) AS INTEGER) AS Age FROM clean"""
