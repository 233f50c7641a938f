"""Record layouts: the 36-field raw employee record and the 19-field clean record."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw record layout: field name and Spark type, in export order.
RECORD_FIELDS: list[tuple[str, T.DataType]] = [
    ("Employee_Name", T.StringType()),
    ("EmpID", T.LongType()),
    ("MarriedID", T.IntegerType()),
    ("MaritalStatusID", T.IntegerType()),
    ("GenderID", T.IntegerType()),
    ("EmpStatusID", T.IntegerType()),
    ("DeptID", T.IntegerType()),
    ("PerfScoreID", T.IntegerType()),
    ("FromDiversityJobFairID", T.IntegerType()),
    ("PayRate", T.DoubleType()),
    ("Termd", T.IntegerType()),
    ("PositionID", T.IntegerType()),
    ("Position", T.StringType()),
    ("State", T.StringType()),
    ("Zip", T.StringType()),
    ("DOB", T.DateType()),
    ("Sex", T.StringType()),
    ("MaritalDesc", T.StringType()),
    ("CitizenDesc", T.StringType()),
    ("HispanicLatino", T.StringType()),
    ("RaceDesc", T.StringType()),
    ("DateofHire", T.DateType()),
    ("DateofTermination", T.DateType()),
    ("TermReason", T.StringType()),
    ("EmploymentStatus", T.StringType()),
    ("Department", T.StringType()),
    ("ManagerName", T.StringType()),
    ("ManagerID", T.LongType()),
    ("RecruitmentSource", T.StringType()),
    ("PerformanceScore", T.StringType()),
    ("EngagementSurvey", T.DoubleType()),
    ("EmpSatisfaction", T.IntegerType()),
    ("SpecialProjectsCount", T.IntegerType()),
    ("LastPerformanceReview_Date", T.DateType()),
    ("DaysLateLast30", T.IntegerType()),
    ("Original_DS", T.StringType()),
]

RECORD_COLUMNS: list[str] = [name for name, _ in RECORD_FIELDS]
RECORD_TYPES: dict[str, T.DataType] = dict(RECORD_FIELDS)

RECORD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RECORD_FIELDS])

# Source systems spell one header differently from the stored column name.
HEADER_ALIASES: dict[str, str] = {"Original DS": "Original_DS"}

# The 19 columns of the clean table, in output order.
CLEAN_COLUMNS: list[str] = [
    "EmpID", "Employee_Name", "DOB", "Sex", "MaritalDesc", "RaceDesc", "State",
    "DateofHire", "DateofTermination", "TermReason", "EmploymentStatus",
    "Department", "Position", "ManagerName", "PayRate", "PerformanceScore",
    "EngagementSurvey", "EmpSatisfaction", "SpecialProjectsCount",
]

# Numeric analysis columns of the clean table (EmpID is an identifier, not a measure).
NUMERIC_MEASURES: list[str] = [
    "PayRate", "PerformanceScore", "EngagementSurvey", "EmpSatisfaction", "SpecialProjectsCount",
]

# Text columns of the clean table.
TEXT_COLUMNS: list[str] = [
    "Employee_Name", "Sex", "MaritalDesc", "RaceDesc", "State", "TermReason",
    "EmploymentStatus", "Department", "Position", "ManagerName",
]

# The 18 fields of an employee profile, in display order.
PROFILE_COLUMNS: list[str] = [
    "EmpID", "Employee_Name", "Position", "Department", "EmploymentStatus", "Age", "Sex",
    "MaritalDesc", "RaceDesc", "State", "TenureYears", "DateofHire", "DateofTermination",
    "MonthlyPay", "ManagerName", "PerformanceScore", "EngagementSurvey", "EmpSatisfaction",
]


def missing_columns(df, required) -> list[str]:
    """Names in ``required`` that ``df`` lacks."""
    have = set(df.columns)
    return [c for c in required if c not in have]


def require_columns(df, required, what: str = "input") -> None:
    """Raise a clear error when ``df`` lacks any of ``required``."""
    gone = missing_columns(df, required)
    if gone:
        raise ValueError(f"{what} lacks required columns: {', '.join(gone)}")
