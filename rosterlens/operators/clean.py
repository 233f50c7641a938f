"""Cleaning: from the raw 36-field record to the 19-field clean record.

One projection, no shuffle.  Every row is kept, repeats included; nothing is
trimmed or case-folded, so dirty values stay visible to the audits.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlens.functions.dates import DEFAULT_DATE_FORMATS, parse_date
from rosterlens.functions.recode import (
    FILL_VALUES,
    PERFORMANCE_RANKS,
    SEX_LABELS,
    STATE_NAMES,
    lookup_or_null,
    reorder_name,
    replace_exact,
)
from rosterlens.functions.rounding import nan_to_null
from rosterlens.schema import CLEAN_COLUMNS, require_columns


def select_columns(df: DataFrame, keep: Sequence[str] | None = None, drop: Iterable[str] = (),
                   ignore_missing: bool = False) -> DataFrame:
    """Keep the ``keep`` columns (all when None), then drop ``drop``.

    With ``ignore_missing`` names that do not exist are skipped instead of raising.
    """
    have = set(df.columns)
    if keep is not None:
        if ignore_missing:
            keep = [c for c in keep if c in have]
        else:
            require_columns(df, keep)
        df = df.select(*keep)
    drop = list(drop)
    if not ignore_missing:
        require_columns(df, drop)
    return df.drop(*drop)


def select_by_type(df: DataFrame, kind: str, exclude: Iterable[str] = ()) -> DataFrame:
    """Keep the numeric (``kind='numeric'``) or the text (``kind='text'``) columns."""
    exclude = set(exclude)
    if kind == "numeric":
        wanted = (T.NumericType,)
    elif kind == "text":
        wanted = (T.StringType,)
    else:
        raise ValueError("kind must be 'numeric' or 'text'")
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, wanted) and f.name not in exclude]
    return df.select(*cols)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object] = FILL_VALUES) -> DataFrame:
    """Fill nulls of the named columns with their defaults."""
    return df.fillna(dict(defaults))


def recode_sex(df: DataFrame, labels: Mapping[str, str] = SEX_LABELS) -> DataFrame:
    """``M`` to ``Male`` and ``F`` to ``Female`` by exact match; other values pass through."""
    return df.withColumn("Sex", replace_exact("Sex", labels))


def reorder_names(df: DataFrame) -> DataFrame:
    """``Last, First`` becomes ``First Last``; names without comma plus space are unchanged."""
    return df.withColumn("Employee_Name", reorder_name("Employee_Name"))


def encode_performance(df: DataFrame, ranks: Mapping[str, int] = PERFORMANCE_RANKS) -> DataFrame:
    """Performance labels to ranks 1 to 4; other labels become null."""
    return df.withColumn("PerformanceScore", lookup_or_null("PerformanceScore", ranks).cast("int"))


def expand_state(df: DataFrame, names: Mapping[str, str] = STATE_NAMES) -> DataFrame:
    """State codes to names; codes outside the table become null."""
    return df.withColumn("State", lookup_or_null("State", names))


def parse_dates(df: DataFrame, columns: Sequence[str],
                formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> DataFrame:
    """Parse text columns to dates; values no format accepts become null."""
    return df.withColumns({c: parse_date(F.col(c).cast("string"), formats) for c in columns})


def clean_employees(raw: DataFrame,
                    fills: Mapping[str, str] = FILL_VALUES,
                    sex_labels: Mapping[str, str] = SEX_LABELS,
                    performance_ranks: Mapping[str, int] = PERFORMANCE_RANKS,
                    state_names: Mapping[str, str] = STATE_NAMES) -> DataFrame:
    """The preparation job: keep 19 analysis fields, fill two text gaps, recode four fields.

    Pay stays null where it is missing (NaN becomes null); analyses decide how
    to treat it.  Termination dates are left alone.
    """
    require_columns(raw, CLEAN_COLUMNS, "raw employee table")
    recoded = {
        "Employee_Name": reorder_name("Employee_Name"),
        "Sex": replace_exact("Sex", sex_labels),
        "State": lookup_or_null("State", state_names),
        "TermReason": F.coalesce(F.col("TermReason"), F.lit(fills["TermReason"])),
        "ManagerName": F.coalesce(F.col("ManagerName"), F.lit(fills["ManagerName"])),
        "PayRate": nan_to_null(F.col("PayRate").cast("double")),
        "PerformanceScore": lookup_or_null("PerformanceScore", performance_ranks).cast("int"),
    }
    return raw.select([recoded.get(c, F.col(c)).alias(c) for c in CLEAN_COLUMNS])


# ---------------------------------------------------------------- the same results in DuckDB SQL
# The same preparation in DuckDB SQL over the raw ``employee_records`` view; the
# analysis statements of the other modules start from it.


def _sql_case(column: str, mapping: Mapping, otherwise: str) -> str:
    def q(v):
        return "'" + str(v).replace("'", "''") + "'" if isinstance(v, str) else str(v)
    arms = " ".join(f"WHEN {q(k)} THEN {q(v)}" for k, v in mapping.items())
    return f"CASE {column} {arms} ELSE {otherwise} END"


CLEAN_RECORDS_SQL = f"""
SELECT
  EmpID,
  array_to_string(list_reverse(string_split(Employee_Name, ', ')), ' ') AS Employee_Name,
  DOB,
  {_sql_case('Sex', SEX_LABELS, 'Sex')} AS Sex,
  MaritalDesc,
  RaceDesc,
  {_sql_case('State', STATE_NAMES, 'NULL')} AS State,
  DateofHire,
  DateofTermination,
  coalesce(TermReason, 'Unknown') AS TermReason,
  EmploymentStatus,
  Department,
  Position,
  coalesce(ManagerName, 'No Manager') AS ManagerName,
  CASE WHEN isnan(PayRate) THEN NULL ELSE PayRate END AS PayRate,
  CAST({_sql_case('PerformanceScore', PERFORMANCE_RANKS, 'NULL')} AS INTEGER) AS PerformanceScore,
  EngagementSurvey,
  EmpSatisfaction,
  SpecialProjectsCount
FROM employee_records
"""

# Prefix for statements over the clean records.
WITH_CLEAN_SQL = f"WITH clean AS ({CLEAN_RECORDS_SQL})"

# The latest event year of the raw table: the default analysis year.
LATEST_YEAR_SQL = """(SELECT CAST(greatest(max(year(DateofHire)), max(year(DateofTermination))) AS INTEGER)
  FROM employee_records)"""

CLEAN_EMPLOYEE_RECORDS_SQL = CLEAN_RECORDS_SQL
