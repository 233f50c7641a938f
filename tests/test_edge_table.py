"""Ten invented clean records whose answers were worked out by hand.

They pin down the odd corners: a year with no event (2015), a null hire date,
a termination before the hire, lower-case and null statuses, null pay, ties in
reasons and sexes, and ages on both edges of the fixed bands.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rosterlens.operators import cohorts, demographics, departments, kpi, movement, reasons, scores
from rosterlens.schema import CLEAN_COLUMNS

# Made-up records for the test: (EmpID, DOB, Sex, MaritalDesc, DateofHire, DateofTermination, TermReason,
# EmploymentStatus, Department, PayRate, PerformanceScore, EngagementSurvey, EmpSatisfaction, SpecialProjectsCount)
EDGE_ROWS = [
    (1, "1996-03-01", "Female", "Single", "2014-01-01", None, "Unknown", "Active", "Sales", 20.0, 3, 2.5, 3, 0),
    (2, "1951-07-04", "Male", "Married", "2014-01-15", None, "Unknown", "active", "IT/IS", 50.0, 4, 3.5, 5, 6),
    (3, "1950-01-01", "Male", "Single", "2014-06-30", None, "Unknown", "Active", "IT/IS", None, 3, 4.5, 5, 4),
    (4, "1970-12-31", "Female", "Married", "2016-02-29", "2016-02-29", "hours", "Voluntarily Terminated", "Sales", 15.0, 1, 1.0, 2, 0),
    (5, "1980-05-05", "Male", "Divorced", "2014-03-10", "2016-12-31", "unhappy", "Voluntarily Terminated", "Production", 25.0, 2, 3.0, 1, 1),
    (6, "1985-08-08", "Female", None, "2016-05-02", None, "Unknown", "Leave of Absence", "Production", 30.0, 3, 4.0, 4, 0),
    (7, "1975-02-02", "Male", "Single", None, "2016-08-01", "attendance", "Terminated for Cause", "Production", 18.0, 1, 2.0, 2, 2),
    (8, "1990-10-10", "Female", "Single", "2017-04-01", "2016-04-01", "Unknown", None, "Sales", 22.0, 3, 3.0, 3, 0),
    (9, "1997-01-20", "Female", "Widowed", "2016-09-01", "2017-03-15", "hours", "Active", None, 40.0, 4, 0.5, 3, 3),
    (10, None, "Male", "Married", "2017-12-31", None, "Unknown", "Future Start", "Admin", 35.0, None, 5.0, 4, None),
]


def _date(s):
    return dt.date.fromisoformat(s) if s else None


@pytest.fixture(scope="module")
def edge(spark):
    schema = ("EmpID long, DOB date, Sex string, MaritalDesc string, DateofHire date, DateofTermination date, "
              "TermReason string, EmploymentStatus string, Department string, PayRate double, "
              "PerformanceScore int, EngagementSurvey double, EmpSatisfaction int, SpecialProjectsCount int")
    rows = [(r[0], _date(r[1]), r[2], r[3], _date(r[4]), _date(r[5]), *r[6:]) for r in EDGE_ROWS]
    df = spark.createDataFrame(rows, schema)
    # Text columns the table does not state are null.
    return df.select([F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in CLEAN_COLUMNS])


def ids(df):
    return sorted(r.EmpID for r in df.select("EmpID").collect())


def test_year_domain_skips_gap_year(edge):
    assert sorted(r.year for r in kpi.year_domain(edge).collect()) == [2014, 2016, 2017]


def test_cohorts(edge):
    assert ids(cohorts.on_roll(edge, 2016)) == [1, 2, 3, 4, 5, 6, 9]
    assert ids(cohorts.active_in(edge, 2016)) == [1, 2, 3, 9]
    assert ids(cohorts.leavers_in(edge, 2016)) == [4, 5, 7, 8]
    assert ids(cohorts.leavers_in(edge, 2017)) == [9]
    assert ids(cohorts.confirmed_leavers_in(edge, 2016)) == [4, 5, 7, 8]
    assert ids(cohorts.confirmed_leavers_in(edge, 2017)) == []


def test_kpi_trend(edge):
    got = sorted(tuple(r) for r in kpi.kpi_trend(edge).collect())
    assert got == [
        (2014, 4, 0, 0.0, 0.82, 3800.0),
        (2016, 7, 4, 57.14, 1.75, 4114.29),
        (2017, 6, 1, 16.67, 2.28, 4666.67),
    ]


def test_kpi_scorecard_uses_previous_calendar_year(edge):
    got = {r.kpi: r for r in kpi.kpi_scorecard(edge, 2016).collect()}
    assert (got["active"].value, got["active"].previous) == (4.0, 3.0)
    assert got["active"].change == pytest.approx(33.333333333)
    assert got["active"].direction == "good"
    assert (got["leavers"].value, got["leavers"].previous, got["leavers"].change) == (4.0, 0.0, 0.0)
    assert got["leavers"].direction == "neutral"
    assert got["turnover_rate"].change == pytest.approx(57.14)
    assert got["turnover_rate"].direction == "bad"
    # The base is 2015, whose roll (IDs 1, 2, 3, 5) has tenure to 2015-12-31, not 2014's 0.82.
    assert round(got["avg_tenure"].previous, 2) == 1.82


def test_kpi_current(edge):
    assert tuple(kpi.kpi_current(edge).first()) == (3, 1, 16.67, 2.28, 5600.0)


def test_cumulative_active(edge):
    assert sorted(tuple(r) for r in kpi.cumulative_active(edge).collect()) == [(2014, 2), (2016, 3), (2017, 3)]


def test_year_over_year_previous_of_gap_year(edge):
    got = {(r.year, r.kpi): r for r in kpi.year_over_year(edge).collect()}
    assert len(got) == 15
    assert got[(2016, "active")].previous == 3.0
    assert got[(2014, "active")].previous == 0.0 and got[(2014, "active")].change == 0.0


@pytest.mark.parametrize("grain,rows", [("M", 96), ("Q", 32), ("Y", 8)])
def test_movement_trend_fills_gaps(edge, grain, rows):
    trend = movement.movement_trend(edge, grain)
    assert trend.count() == rows
    totals = {r.Metric: r.total for r in trend.groupBy("Metric").agg(F.sum("count").alias("total")).collect()}
    assert totals == {"Hiring": 9, "Turnover": 5}


def test_movement_trend_one_metric_keeps_range(edge):
    assert movement.movement_trend(edge, "M", "Turnover").count() == 48


def test_movement_pivot_has_no_empty_months(edge):
    assert movement.movement_pivot(edge).count() == 12


def test_top_reason_ties_go_to_capitals(edge):
    got = {r.year: r.reason for r in reasons.top_reason_per_year(edge).collect()}
    assert got == {2016: "Unknown", 2017: "hours"}


def test_engagement_dense_half_to_even(edge):
    got = [r["count"] for r in scores.score_distribution_dense(edge, 2016).orderBy("score").collect()]
    assert got == [0, 1, 0, 2, 0]


def test_score_summary(edge):
    got = {r.measure: r for r in scores.score_summary(edge, 2016).collect()}
    assert got["EngagementSurvey"].mean == pytest.approx(2.75) and got["EngagementSurvey"].mode == 4
    assert got["EmpSatisfaction"].mean == pytest.approx(4.0) and got["EmpSatisfaction"].mode == 3


def test_age_bands_fixed_edges(edge):
    got = {r.label: r["count"] for r in demographics.age_bands_fixed(edge, 2016, "active").collect()}
    assert len(got) == 9
    assert got["20-24"] == 1 and got["60-64"] == 1
    assert sum(got.values()) == 2


def test_age_bands_adaptive_follow_data(edge):
    got = [(r.band_start, r["count"]) for r in demographics.age_bands_adaptive(edge, 2016, "leavers").orderBy("band_start").collect()]
    assert got == [(25, 1), (30, 0), (35, 1), (40, 1), (45, 1)]


def test_gender_majority_tie_goes_to_female(edge):
    assert tuple(demographics.gender_majority(edge, 2016, "active").first()) == ("Female", 2, 50.0)


def test_workload_vs_turnover(edge):
    got = sorted(tuple(r) for r in departments.workload_vs_turnover(edge).collect())
    assert got == [
        ("Admin", None, 1, 0, 0.0),
        ("IT/IS", 5.0, 2, 0, 0.0),
        ("Production", 1.0, 3, 2, 66.67),
        ("Sales", 0.0, 3, 2, 66.67),
    ]


def test_empty_cohort_gives_no_extremes_and_no_modal_band(edge):
    assert departments.department_extremes(edge, 1990).count() == 0
    assert demographics.modal_age_band(edge, 1990).count() == 0
    assert demographics.gender_majority(edge, 1990).count() == 0
    cd = {r.cohort: r for r in demographics.cohort_demographics(edge, 1990).collect()}
    assert cd["active"].size == 0 and cd["active"].age_band is None and cd["active"].majority_sex is None


def test_modal_band_with_no_age_in_range(edge):
    # In 2016 the leavers are aged 28 to 45: the fullest fixed band wins, the youngest on ties.
    assert tuple(demographics.modal_age_band(edge, 2016, "leavers").first()) == ("25-29", 1)
    # Active staff of 2014 are aged 18, 63 and 64.
    assert tuple(demographics.modal_age_band(edge, 2014, "active").first()) == ("60-64", 2)
    # With only the 18-year-old, no age is in range: the first band with 0.
    only_young = edge.where(F.col("EmpID") == 1)
    assert tuple(demographics.modal_age_band(only_young, 2014, "active").first()) == ("20-24", 0)


def test_kpis_of_a_year_agree_with_trend(edge):
    for year in (2014, 2016, 2017):
        t = kpi.turnover_rate(edge, year).first()
        trend = {r.year: r for r in kpi.kpi_trend(edge).collect()}[year]
        assert (t.leavers, t.on_roll, t.turnover_rate) == (trend.leavers, trend.on_roll, trend.turnover_rate)
        assert round(kpi.avg_tenure(edge, year).first().avg_tenure, 2) == trend.avg_tenure
        assert round(kpi.avg_monthly_pay(edge, year).first().avg_monthly_pay, 2) == trend.avg_monthly_pay


def test_adaptive_bands_without_ages_span_20_to_65(edge):
    no_ages = edge.where(F.col("DOB").isNull())
    got = [(r.band_start, r.band_end, r["count"]) for r in
           demographics.age_bands_adaptive(no_ages, 2017, "active").orderBy("band_start").collect()]
    assert got == [(b, b + 5, 0) for b in range(20, 70, 5)]
