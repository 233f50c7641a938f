"""Every report of the library as a job of ``(spark, data_dir)``.

``data_dir`` is the folder holding the stored tables (``employee_records``,
``sheet_lines``, ``workbook_cells``).  Reports that take a year use the latest
event year of the data, found by a small job of its own; reports
that take a date use today.  Jobs with a write step write under
``sinks.default_output_dir(spark)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlens.operators import (
    clean,
    cohorts,
    demographics,
    departments,
    derive,
    directory,
    exit_risk,
    kpi,
    master,
    movement,
    profile,
    reasons,
    retention,
    scores,
)
from rosterlens.sources import combine, records, redelivered, sheets, sinks, workbooks


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.read_employee_records(spark, data_dir)


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_employees(raw_records(spark, data_dir))


# ---------------------------------------------------------------- preparation


def clean_employee_records(spark: SparkSession, data_dir: str, csv_copy: bool = False) -> DataFrame:
    """Clean the main export and save it as Parquet (optionally also as CSV); returns the saved table."""
    out = sinks.default_output_dir(spark)
    cleaned = clean_records(spark, data_dir)
    saved = sinks.replace_table(cleaned, out, "clean_records")
    if csv_copy:
        sinks.replace_csv(saved, out, "clean_records_csv")
    return saved


def clean_csv_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the clean table as CSV for tools outside Spark; returns what they read from it."""
    return sinks.replace_csv(clean_records(spark, data_dir), sinks.default_output_dir(spark), "clean_records_csv")


def derive_employee_measures(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return derive.derive_employee_measures(clean_records(spark, data_dir), as_of)


def tenure_at_year_end(spark: SparkSession, data_dir: str, year=None) -> DataFrame:
    c = clean_records(spark, data_dir)
    return derive.tenure_at_year_end(c, kpi.resolve_year(c, year))


def age_in_year(spark: SparkSession, data_dir: str, year=None) -> DataFrame:
    c = clean_records(spark, data_dir)
    return derive.age_in_year(c, kpi.resolve_year(c, year))


def score_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.score_buckets(clean_records(spark, data_dir))


# ---------------------------------------------------------------- sources


def load_sheet_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = records.read_table(spark, data_dir, "sheet_lines")
    return sheets.run_sheet_exports(spark, lines, sinks.default_output_dir(spark))


def load_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = records.read_table(spark, data_dir, "workbook_cells")
    return workbooks.run_workbooks(spark, cells, sinks.default_output_dir(spark))


def all_source_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main export, the CSV exports and the workbooks as one raw table (not written)."""
    sheet_records, _ = sheets.load_sheet_exports(records.read_table(spark, data_dir, "sheet_lines"))
    workbook_records = workbooks.load_workbooks(records.read_table(spark, data_dir, "workbook_cells"))
    return combine.combine_record_sources(raw_records(spark, data_dir), sheet_records, workbook_records)


def combine_record_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the combined raw table of all three sources; returns it read back."""
    return sinks.write_table(all_source_records(spark, data_dir), f"{sinks.default_output_dir(spark)}/combined_records")


def employee_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one master record per employee of all sources, and the records without an employee number beside it."""
    out = sinks.default_output_dir(spark)
    combined = combine_record_sources(spark, data_dir)
    sinks.replace_table(master.records_without_id(combined), out, "records_without_id")
    return sinks.replace_table(master.employee_master(combined), out, "employee_master")


def redelivered_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV exports whose content equals that of an export with a smaller name."""
    return redelivered.redelivered_exports(records.read_table(spark, data_dir, "sheet_lines"))


def combined_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly KPI trend over the records of all three sources together."""
    return kpi.kpi_trend(clean.clean_employees(all_source_records(spark, data_dir)))


# ---------------------------------------------------------------- years and cohorts


def year_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.year_domain(raw_records(spark, data_dir))


def latest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.latest_year(raw_records(spark, data_dir))


def roll_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.roll_by_year(clean_records(spark, data_dir))


def on_roll_members(spark: SparkSession, data_dir: str, year=None) -> DataFrame:
    c = clean_records(spark, data_dir)
    return cohorts.member_columns(cohorts.on_roll(c, kpi.resolve_year(c, year)))


def active_members(spark: SparkSession, data_dir: str, year=None) -> DataFrame:
    c = clean_records(spark, data_dir)
    return cohorts.member_columns(cohorts.active_in(c, kpi.resolve_year(c, year)))


def leaver_members(spark: SparkSession, data_dir: str, year=None) -> DataFrame:
    c = clean_records(spark, data_dir)
    return cohorts.member_columns(cohorts.leavers_in(c, kpi.resolve_year(c, year)), "TermReason")


def confirmed_leaver_members(spark: SparkSession, data_dir: str, year=None) -> DataFrame:
    c = clean_records(spark, data_dir)
    return cohorts.member_columns(cohorts.confirmed_leavers_in(c, kpi.resolve_year(c, year)))


def ever_left_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.ever_left_count(raw_records(spark, data_dir))


# ---------------------------------------------------------------- KPIs


def active_headcount(spark: SparkSession, data_dir: str, year=None) -> DataFrame:
    return kpi.active_headcount(clean_records(spark, data_dir), year)


def leaver_count(spark: SparkSession, data_dir: str, year=None) -> DataFrame:
    return kpi.leaver_count(clean_records(spark, data_dir), year)


def turnover_rate(spark: SparkSession, data_dir: str, year=None) -> DataFrame:
    return kpi.turnover_rate(clean_records(spark, data_dir), year)


def avg_tenure(spark: SparkSession, data_dir: str, year=None) -> DataFrame:
    return kpi.avg_tenure(clean_records(spark, data_dir), year)


def avg_monthly_pay(spark: SparkSession, data_dir: str, year=None, null_as_zero: bool = True) -> DataFrame:
    return kpi.avg_monthly_pay(clean_records(spark, data_dir), year, null_as_zero)


def kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.kpi_trend(clean_records(spark, data_dir))


def department_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.department_kpi_trend(clean_records(spark, data_dir))


def kpi_scorecard(spark: SparkSession, data_dir: str, year=None) -> DataFrame:
    return kpi.kpi_scorecard(clean_records(spark, data_dir), year)


def kpi_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.kpi_current(clean_records(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.year_over_year(clean_records(spark, data_dir))


def cumulative_active(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.cumulative_active(clean_records(spark, data_dir))


# ---------------------------------------------------------------- movement


def movement_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return movement.movement_events(clean_records(spark, data_dir))


def period_labels(spark: SparkSession, data_dir: str, grain: str = "M") -> DataFrame:
    return movement.period_labels(movement.movement_events(clean_records(spark, data_dir)), grain)


def period_spine(spark: SparkSession, data_dir: str, grain: str = "M") -> DataFrame:
    return movement.period_spine(clean_records(spark, data_dir), grain)


def movement_counts(spark: SparkSession, data_dir: str, grain: str = "M") -> DataFrame:
    return movement.movement_counts(clean_records(spark, data_dir), grain)


def movement_trend(spark: SparkSession, data_dir: str, grain: str = "M", metric: str | None = None) -> DataFrame:
    return movement.movement_trend(clean_records(spark, data_dir), grain, metric)


def movement_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return movement.movement_pivot(clean_records(spark, data_dir))


def trend_summary(spark: SparkSession, data_dir: str, grain: str = "M", metric: str | None = None) -> DataFrame:
    return movement.trend_summary(clean_records(spark, data_dir), grain, metric)


def peak_periods(spark: SparkSession, data_dir: str, grain: str = "M") -> DataFrame:
    return movement.peak_periods(clean_records(spark, data_dir), grain)


# ---------------------------------------------------------------- profiling


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_profile(raw_records(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_count(raw_records(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str, only_missing: bool = False) -> DataFrame:
    return profile.missing_profile(raw_records(spark, data_dir), only_missing)


def distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_profile(clean_records(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_numeric(clean_records(spark, data_dir))


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_describe_numeric(clean_records(spark, data_dir))


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_categorical(clean_records(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.box_stats(clean_records(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_distinct_counts(raw_records(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return directory.preview_rows(clean_records(spark, data_dir), n)


# ---------------------------------------------------------------- reasons and departments


def reason_counts(spark: SparkSession, data_dir: str, year=None) -> DataFrame:
    c = clean_records(spark, data_dir)
    return reasons.reason_counts(c, kpi.resolve_year(c, year))


def reason_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reasons.reason_counts_by_year(clean_records(spark, data_dir))


def reason_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reasons.reason_month_matrix(clean_records(spark, data_dir))


def top_reason_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reasons.top_reason_per_year(clean_records(spark, data_dir))


def top_category(spark: SparkSession, data_dir: str, year=None) -> DataFrame:
    c = clean_records(spark, data_dir)
    return reasons.top_category(c, kpi.resolve_year(c, year))


def department_headcount(spark: SparkSession, data_dir: str, year=None) -> DataFrame:
    c = clean_records(spark, data_dir)
    return departments.department_headcount(c, kpi.resolve_year(c, year))


def department_projects(spark: SparkSession, data_dir: str, year=None) -> DataFrame:
    c = clean_records(spark, data_dir)
    return departments.department_projects(c, kpi.resolve_year(c, year))


def department_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return departments.department_workload(clean_records(spark, data_dir))


def department_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return departments.department_turnover(clean_records(spark, data_dir))


def workload_vs_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return departments.workload_vs_turnover(clean_records(spark, data_dir))


def manager_headcount(spark: SparkSession, data_dir: str, year=None) -> DataFrame:
    c = clean_records(spark, data_dir)
    return departments.manager_headcount(c, kpi.resolve_year(c, year))


def department_extremes(spark: SparkSession, data_dir: str, year=None) -> DataFrame:
    c = clean_records(spark, data_dir)
    return departments.department_extremes(c, kpi.resolve_year(c, year))


# ---------------------------------------------------------------- scores and demographics


def score_distribution(spark: SparkSession, data_dir: str, year=None) -> DataFrame:
    c = clean_records(spark, data_dir)
    return scores.score_distribution(c, kpi.resolve_year(c, year))


def score_distribution_dense(spark: SparkSession, data_dir: str, year=None, measure: str = "EngagementSurvey",
                             low: int = 1, high: int = 5) -> DataFrame:
    c = clean_records(spark, data_dir)
    return scores.score_distribution_dense(c, kpi.resolve_year(c, year), measure, low, high)


def score_summary(spark: SparkSession, data_dir: str, year=None) -> DataFrame:
    c = clean_records(spark, data_dir)
    return scores.score_summary(c, kpi.resolve_year(c, year))


def gender_distribution(spark: SparkSession, data_dir: str, year=None, which: str = "active") -> DataFrame:
    c = clean_records(spark, data_dir)
    return demographics.gender_distribution(c, kpi.resolve_year(c, year), which)


def gender_majority(spark: SparkSession, data_dir: str, year=None, which: str = "active") -> DataFrame:
    c = clean_records(spark, data_dir)
    return demographics.gender_majority(c, kpi.resolve_year(c, year), which)


def marital_distribution(spark: SparkSession, data_dir: str, year=None, which: str = "active") -> DataFrame:
    c = clean_records(spark, data_dir)
    return demographics.marital_distribution(c, kpi.resolve_year(c, year), which)


def age_distribution(spark: SparkSession, data_dir: str, year=None, which: str = "active", width: int = 1) -> DataFrame:
    c = clean_records(spark, data_dir)
    return demographics.age_distribution(c, kpi.resolve_year(c, year), which, width)


def age_bands_fixed(spark: SparkSession, data_dir: str, year=None, which: str = "active") -> DataFrame:
    c = clean_records(spark, data_dir)
    return demographics.age_bands_fixed(c, kpi.resolve_year(c, year), which)


def age_bands_adaptive(spark: SparkSession, data_dir: str, year=None, which: str = "active") -> DataFrame:
    c = clean_records(spark, data_dir)
    return demographics.age_bands_adaptive(c, kpi.resolve_year(c, year), which)


def modal_age_band(spark: SparkSession, data_dir: str, year=None, which: str = "active") -> DataFrame:
    c = clean_records(spark, data_dir)
    return demographics.modal_age_band(c, kpi.resolve_year(c, year), which)


def cohort_demographics(spark: SparkSession, data_dir: str, year=None) -> DataFrame:
    c = clean_records(spark, data_dir)
    return demographics.cohort_demographics(c, kpi.resolve_year(c, year))


# ---------------------------------------------------------------- directory


def employee_directory(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return directory.employee_directory(clean_records(spark, data_dir), **options)


def directory_count(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return directory.directory_count(clean_records(spark, data_dir), **options)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.filter_options(clean_records(spark, data_dir))


def employee_details(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return directory.employee_details(clean_records(spark, data_dir), as_of)


# ---------------------------------------------------------------- who stays and who leaves


def turnover_risk_groups(spark: SparkSession, data_dir: str, year=None) -> DataFrame:
    """Turnover of every group by sex, age band, marital status and department, with all subtotals."""
    c = clean_records(spark, data_dir)
    return retention.turnover_risk_groups(c, kpi.resolve_year(c, year))


def retention_curves(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """How many of each year's hires stayed 1, 2, 3 ... years; by default up to the end of the year before the latest."""
    c = clean_records(spark, data_dir)
    return retention.retention_curves(c, as_of or retention.default_retention_date(c))


def headcount_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening staff, hires, exits and closing staff per department and month."""
    return retention.headcount_bridge(clean_records(spark, data_dir))


def exit_risk_scores(spark: SparkSession, data_dir: str, year=None) -> DataFrame:
    """Everyone's risk of leaving in a year (default: the one before the latest), with the model, its influences and quality saved."""
    c = clean_records(spark, data_dir)
    if year is None:
        latest = kpi.latest_year_value(c)
        year = None if latest is None else latest - 1
    return exit_risk.run_exit_risk(c, year, sinks.default_output_dir(spark))
