"""Retention, turnover groups and the headcount walk on records made up for the tests."""

from __future__ import annotations

import datetime as dt

from rosterlens.operators import kpi, retention
from rosterlens.plans import catalog

SCHEMA = ("EmpID long, DOB date, Sex string, MaritalDesc string, Department string, DateofHire date, DateofTermination date, "
          "EmploymentStatus string, PayRate double")


def staff(spark, *rows):
    """Records of (Sex, birth year, MaritalDesc, Department, hire date, termination date)."""
    def date(text):
        return text and dt.date.fromisoformat(text)
    return spark.createDataFrame([(i, dt.date(born, 7, 1) if born else None, sex, marital, dept, date(hired), date(left), None, None)
                                  for i, (sex, born, marital, dept, hired, left) in enumerate(rows)], SCHEMA)


def test_missing_values_are_not_all_values(spark):
    df = staff(spark, (None, None, None, None, "2020-01-01", None), ("F", 1990, "Single", "IT", "2020-01-01", "2023-05-01"),
               ("M", 1991, None, "IT", None, "2023-01-01"), ("M", 1991, "Single", "IT", "2024-01-01", None))
    rows = {tuple(r)[:4]: tuple(r)[4:] for r in retention.turnover_risk_groups(df, 2023).collect()}
    assert rows[None, None, None, None] == (2, 2, 100.0)
    assert rows[None, None, None, "IT"] == (1, 2, 200.0)
    assert rows["M", 30, None, "IT"] == (0, 1, 0.0)
    assert rows["F", 30, "Single", "IT"] == (1, 1, 100.0)
    assert len(rows) == 16 + 8 - 4  # both known people, less the groups that they share


def test_total_group_equals_the_trend(spark, small_dir):
    c = catalog.clean_records(spark, small_dir)
    for year in (2012, 2024):
        total = retention.turnover_risk_groups(c, year).where("coalesce(Sex, string(age_band), MaritalDesc, Department) is null").collect()
        trend = kpi.kpi_trend(c).where(f"year = {year}").select("on_roll", "leavers", "turnover_rate").collect()
        assert [tuple(r)[4:] for r in total] == [tuple(r) for r in trend]


def test_exact_anniversaries(spark):
    df = staff(spark, ("F", 1990, None, None, "2016-01-01", "2020-01-01"),  # 1461 days: four years to the day
               ("F", 1990, None, None, "2016-01-01", "2019-12-31"), ("F", 1990, None, None, "2016-01-01", None),
               ("F", 1990, None, None, "2016-01-01", "2015-06-01"), ("F", 1990, None, None, None, "2018-01-01"))
    rows = sorted(map(tuple, retention.retention_curves(df, dt.date(2020, 1, 1)).collect()))
    assert rows == [(2016, 1, 4, 3, 75.0), (2016, 2, 4, 3, 75.0), (2016, 3, 4, 3, 75.0), (2016, 4, 4, 2, 50.0)]


def test_retention_never_rises(spark, small_dir):
    last = {}
    for r in sorted(catalog.retention_curves(spark, small_dir).collect()):
        before = last.get(r.hire_year, (r.eligible, r.retained))
        assert r.eligible <= before[0] and r.retained <= before[1]
        last[r.hire_year] = (r.eligible, r.retained)
    assert len(last) > 5


def test_last_closing_is_staff_without_termination(spark, small_dir):
    bridge = catalog.headcount_bridge(spark, small_dir).toPandas().sort_values("period")
    months = bridge.groupby("Department").size()
    assert months.nunique() == 1
    c = catalog.clean_records(spark, small_dir).where("DateofHire is not null and Department is not null")
    remaining = {r[0]: r[1] for r in c.groupBy("Department").agg({"EmpID": "count"}).collect()}
    left = {r[0]: r[1] for r in c.where("DateofTermination is not null").groupBy("Department").agg({"EmpID": "count"}).collect()}
    assert bridge.groupby("Department").closing.last().to_dict() == {d: n - left.get(d, 0) for d, n in remaining.items()}


def test_no_records(spark):
    empty = staff(spark)
    assert retention.turnover_risk_groups(empty, 2020).count() == 0
    assert retention.retention_curves(empty, retention.default_retention_date(empty)).count() == 0
    assert retention.headcount_bridge(empty).count() == 0
