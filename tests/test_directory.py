"""Directory filters, Unicode-aware name search, both sort directions, and the profile fields."""

from __future__ import annotations

import datetime as dt

import pytest

from rosterlens.operators import directory


@pytest.fixture(scope="module")
def people(spark):
    # Made-up clean records for the test.
    rows = [
        (3, "Zoë Ashsen", "Analyst", "Sales", "Active", "Mo Ito", dt.date(1990, 1, 1), dt.date(2020, 1, 1), None, 20.0),
        (1, "Björn Fenvik", "Technician", "Production", "Active", "Mo Ito", None, dt.date(2021, 6, 1), None, None),
        (2, "ZOË Reed", "Technician", "Production  ", "active", "Jo Lee", dt.date(1980, 5, 5), None, None, 30.0),
        (4, None, "Analyst", None, "Leave of Absence", "No Manager", dt.date(1970, 3, 3), dt.date(2010, 1, 1),
         dt.date(2015, 1, 1), 25.0),
        (4, "Ana Reed", "Analyst", "Sales", "Voluntarily Terminated", "Jo Lee", dt.date(1985, 3, 3),
         dt.date(2010, 1, 1), dt.date(2015, 1, 1), 25.0),
    ]
    schema = ("EmpID long, Employee_Name string, Position string, Department string, EmploymentStatus string, "
              "ManagerName string, DOB date, DateofHire date, DateofTermination date, PayRate double")
    df = spark.createDataFrame(rows, schema)
    for c, t in [("Sex", "string"), ("MaritalDesc", "string"), ("RaceDesc", "string"), ("State", "string"),
                 ("PerformanceScore", "int"), ("EngagementSurvey", "double"), ("EmpSatisfaction", "int"),
                 ("TermReason", "string"), ("SpecialProjectsCount", "int")]:
        df = df.selectExpr("*", f"CAST(NULL AS {t}) AS {c}")
    return df


def test_filters_are_exact(people):
    assert directory.directory_count(people, department="Production").first()["count"] == 1
    assert directory.directory_count(people, status="Active", manager="Mo Ito").first()["count"] == 2
    assert directory.directory_count(people).first()["count"] == 5


def test_search_is_case_insensitive_and_unicode_aware(people):
    got = sorted(r.EmpID for r in directory.employee_directory(people, pattern="zoë").collect())
    assert got == [2, 3]
    assert directory.directory_count(people, pattern="^ana|fenvik$").first()["count"] == 2
    assert directory.directory_count(people, pattern="").first()["count"] == 5


def test_sort_directions_nulls_last_then_empid(people):
    asc = [r.EmpID for r in directory.employee_directory(people, sort_by="Department", as_of="2025-06-30").collect()]
    assert asc == [1, 2, 3, 4, 4]
    desc = [(r.Department, r.EmpID) for r in directory.employee_directory(
        people, sort_by="Department", ascending=False, as_of="2025-06-30").collect()]
    assert desc == [("Sales", 3), ("Sales", 4), ("Production  ", 2), ("Production", 1), (None, 4)]
    by_age = [r.EmpID for r in directory.employee_directory(people, sort_by="Age", as_of="2025-06-30").collect()]
    assert by_age[-1] == 1


def test_profile_fields(people):
    r = {x.EmpID: x for x in directory.employee_directory(people, as_of="2025-06-30").collect()}
    assert r[3].Age == 35.5 and r[3].MonthlyPay == 3200.0
    assert r[1].MonthlyPay == 0.0 and r[1].Age is None
    assert r[2].TenureYears is None
    assert r[3].TenureYears == pytest.approx((dt.date(2025, 6, 30) - dt.date(2020, 1, 1)).days / 365)


def test_filter_options_skip_null(people):
    got = {(r.column, r.value) for r in directory.filter_options(people).collect()}
    assert ("Department", "Production  ") in got and ("TermYear", "2015") in got
    assert all(v is not None for _, v in got)
