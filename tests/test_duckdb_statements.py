"""Every report with a fixed result against a plain DuckDB statement over the same stored tables.

The statements live beside the Spark code they test; they are written row by
row (cross joins over years, windows for ranks) rather than in the plan shape
of the Spark side.
"""

from __future__ import annotations

import pytest

from rosterlens.operators import (
    clean,
    cohorts,
    demographics,
    departments,
    derive,
    directory,
    kpi,
    movement,
    profile,
    reasons,
    retention,
    scores,
)
from rosterlens.plans import catalog
from rosterlens.sources import redelivered, workbooks
from tests.conftest import assert_same_rows, duck_over

CASES = {
    "kpi_trend": (catalog.kpi_trend, kpi.KPI_TREND_SQL),
    "department_kpi_trend": (catalog.department_kpi_trend, kpi.DEPARTMENT_KPI_TREND_SQL),
    "kpi_scorecard": (catalog.kpi_scorecard, kpi.KPI_SCORECARD_SQL),
    "kpi_current": (catalog.kpi_current, kpi.KPI_CURRENT_SQL),
    "year_over_year": (catalog.year_over_year, kpi.YEAR_OVER_YEAR_SQL),
    "cumulative_active": (catalog.cumulative_active, kpi.CUMULATIVE_ACTIVE_SQL),
    "active_headcount": (catalog.active_headcount, kpi.ACTIVE_HEADCOUNT_SQL),
    "leaver_count": (catalog.leaver_count, kpi.LEAVER_COUNT_SQL),
    "turnover_rate": (catalog.turnover_rate, kpi.TURNOVER_RATE_SQL),
    "avg_tenure": (catalog.avg_tenure, kpi.AVG_TENURE_SQL),
    "avg_monthly_pay": (catalog.avg_monthly_pay, kpi.AVG_MONTHLY_PAY_SQL),
    "year_domain": (catalog.year_domain, kpi.YEAR_DOMAIN_SQL),
    "latest_year": (catalog.latest_year, kpi.LATEST_YEAR_TABLE_SQL),
    "roll_by_year": (catalog.roll_by_year, kpi.ROLL_BY_YEAR_SQL),
    "on_roll_members": (catalog.on_roll_members, cohorts.ON_ROLL_MEMBERS_SQL),
    "active_members": (catalog.active_members, cohorts.ACTIVE_MEMBERS_SQL),
    "leaver_members": (catalog.leaver_members, cohorts.LEAVER_MEMBERS_SQL),
    "confirmed_leaver_members": (catalog.confirmed_leaver_members, cohorts.CONFIRMED_LEAVER_MEMBERS_SQL),
    "ever_left_count": (catalog.ever_left_count, cohorts.EVER_LEFT_COUNT_SQL),
    "clean_employee_records": (catalog.clean_employee_records, clean.CLEAN_EMPLOYEE_RECORDS_SQL),
    "derive_employee_measures": (catalog.derive_employee_measures, derive.DERIVE_EMPLOYEE_MEASURES_SQL),
    "tenure_at_year_end": (catalog.tenure_at_year_end, derive.TENURE_AT_YEAR_END_SQL),
    "age_in_year": (catalog.age_in_year, derive.AGE_IN_YEAR_SQL),
    "score_buckets": (catalog.score_buckets, scores.SCORE_BUCKETS_SQL),
    "load_workbooks": (catalog.load_workbooks, workbooks.LOAD_WORKBOOKS_SQL),
    "movement_events": (catalog.movement_events, movement.MOVEMENT_EVENTS_SQL),
    "period_labels": (catalog.period_labels, movement.PERIOD_LABELS_SQL),
    "period_spine": (catalog.period_spine, movement.PERIOD_SPINE_SQL),
    "movement_counts": (catalog.movement_counts, movement.MOVEMENT_COUNTS_SQL),
    "movement_trend": (catalog.movement_trend, movement.MOVEMENT_TREND_SQL),
    "movement_pivot": (catalog.movement_pivot, movement.MOVEMENT_PIVOT_SQL),
    "trend_summary": (catalog.trend_summary, movement.TREND_SUMMARY_SQL),
    "peak_periods": (catalog.peak_periods, movement.PEAK_PERIODS_SQL),
    "table_profile": (catalog.table_profile, profile.TABLE_PROFILE_SQL),
    "duplicate_count": (catalog.duplicate_count, profile.DUPLICATE_COUNT_SQL),
    "missing_profile": (catalog.missing_profile, profile.MISSING_PROFILE_SQL),
    "distinct_profile": (catalog.distinct_profile, profile.DISTINCT_PROFILE_SQL),
    "describe_numeric": (catalog.describe_numeric, profile.DESCRIBE_NUMERIC_SQL),
    "describe_categorical": (catalog.describe_categorical, profile.DESCRIBE_CATEGORICAL_SQL),
    "box_stats": (catalog.box_stats, profile.BOX_STATS_SQL),
    "preview_rows": (catalog.preview_rows, directory.PREVIEW_ROWS_SQL),
    "reason_counts": (catalog.reason_counts, reasons.REASON_COUNTS_SQL),
    "reason_counts_by_year": (catalog.reason_counts_by_year, reasons.REASON_COUNTS_BY_YEAR_SQL),
    "reason_month_matrix": (catalog.reason_month_matrix, reasons.REASON_MONTH_MATRIX_SQL),
    "top_reason_per_year": (catalog.top_reason_per_year, reasons.TOP_REASON_PER_YEAR_SQL),
    "top_category": (catalog.top_category, reasons.TOP_CATEGORY_SQL),
    "department_headcount": (catalog.department_headcount, departments.DEPARTMENT_HEADCOUNT_SQL),
    "department_projects": (catalog.department_projects, departments.DEPARTMENT_PROJECTS_SQL),
    "department_workload": (catalog.department_workload, departments.DEPARTMENT_WORKLOAD_SQL),
    "department_turnover": (catalog.department_turnover, departments.DEPARTMENT_TURNOVER_SQL),
    "workload_vs_turnover": (catalog.workload_vs_turnover, departments.WORKLOAD_VS_TURNOVER_SQL),
    "department_extremes": (catalog.department_extremes, departments.DEPARTMENT_EXTREMES_SQL),
    "manager_headcount": (catalog.manager_headcount, departments.MANAGER_HEADCOUNT_SQL),
    "score_distribution": (catalog.score_distribution, scores.SCORE_DISTRIBUTION_SQL),
    "score_distribution_dense": (catalog.score_distribution_dense, scores.SCORE_DISTRIBUTION_DENSE_SQL),
    "score_summary": (catalog.score_summary, scores.SCORE_SUMMARY_SQL),
    "gender_distribution": (catalog.gender_distribution, demographics.GENDER_DISTRIBUTION_SQL),
    "gender_majority": (catalog.gender_majority, demographics.GENDER_MAJORITY_SQL),
    "marital_distribution": (catalog.marital_distribution, demographics.MARITAL_DISTRIBUTION_SQL),
    "age_distribution": (catalog.age_distribution, demographics.AGE_DISTRIBUTION_SQL),
    "age_bands_fixed": (catalog.age_bands_fixed, demographics.AGE_BANDS_FIXED_SQL),
    "age_bands_adaptive": (catalog.age_bands_adaptive, demographics.AGE_BANDS_ADAPTIVE_SQL),
    "modal_age_band": (catalog.modal_age_band, demographics.MODAL_AGE_BAND_SQL),
    "cohort_demographics": (catalog.cohort_demographics, demographics.COHORT_DEMOGRAPHICS_SQL),
    "employee_directory": (catalog.employee_directory, directory.EMPLOYEE_DIRECTORY_SQL),
    "directory_count": (catalog.directory_count, directory.DIRECTORY_COUNT_SQL),
    "filter_options": (catalog.filter_options, directory.FILTER_OPTIONS_SQL),
    "turnover_risk_groups": (catalog.turnover_risk_groups, retention.TURNOVER_RISK_GROUPS_SQL),
    "retention_curves": (catalog.retention_curves, retention.RETENTION_CURVES_SQL),
    "headcount_bridge": (catalog.headcount_bridge, retention.HEADCOUNT_BRIDGE_SQL),
    "redelivered_exports": (catalog.redelivered_exports, redelivered.REDELIVERED_EXPORTS_SQL),
    "employee_details": (catalog.employee_details, directory.EMPLOYEE_DETAILS_SQL),
}

# Reports whose row order is part of the result, and the columns that fix it.
ORDERED = {"employee_directory": ["EmpID"], "preview_rows": None}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_duckdb_statement(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    got = job(spark, data_dir).toPandas()
    expected = duck_over(data_dir).execute(sql).fetchdf()
    assert_same_rows(got, expected)
    if name in ORDERED:
        keys = ORDERED[name] or list(got.columns)
        assert_same_rows(got[keys], expected[keys], ordered=True)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_combined_kpi_trend_matches_duckdb_over_all_sources(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    combined = catalog.all_source_records(spark, data_dir).drop("source").toPandas()
    con = duck_over(data_dir)
    con.register("all_records", combined)
    con.execute("CREATE OR REPLACE VIEW employee_records AS SELECT * FROM all_records")
    expected = con.execute(kpi.KPI_TREND_SQL).fetchdf()
    assert_same_rows(catalog.combined_kpi_trend(spark, data_dir).toPandas(), expected)
