"""Whole runs: the notebook's preparation-and-analysis pass and the dashboard's pass for one year.

Each run cleans the records once and saves the clean table; every analysis
then reads that saved Parquet copy (column-pruned, lineage cut) instead of
re-deriving it.  Each output goes to its own folder under a fresh run folder.
The manifest of what was written is saved last, so a run that stopped
half-way has none: ``latest_complete_run`` only ever returns finished runs,
and a rerun simply writes a new run folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.operators import (
    clean,
    demographics,
    departments,
    directory,
    kpi,
    movement,
    profile,
    reasons,
    scores,
)
from rosterlens.sources import sinks
from rosterlens.sources.records import read_employee_records


MANIFEST = "manifest"


def _write_all(spark: SparkSession, run_dir: str, tables: dict[str, DataFrame]) -> DataFrame:
    entries = []
    for name, df in tables.items():
        path = f"{run_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        entries.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(path).alias("path")))
    manifest = entries[0]
    for entry in entries[1:]:
        manifest = manifest.unionByName(entry)
    # Written last: its commit marks the whole run as complete.
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{run_dir}/{MANIFEST}")
    return spark.read.parquet(f"{run_dir}/{MANIFEST}")


def latest_complete_run(spark: SparkSession, runs_dir: str) -> DataFrame:
    """The manifest of the newest run under ``runs_dir`` (``<output>/notebook`` or ``<output>/dashboard``) that finished."""
    finished = sinks.committed_children(spark, runs_dir, "run=", marker=f"{MANIFEST}/{sinks.SUCCESS}")
    if not finished:
        raise FileNotFoundError(f"no finished run under {runs_dir}")
    return spark.read.parquet(f"{finished[-1]}/{MANIFEST}")


def _saved_clean(spark: SparkSession, raw: DataFrame, run_dir: str) -> DataFrame:
    path = f"{run_dir}/clean_records"
    clean.clean_employees(raw).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def notebook_analysis_run(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          as_of=None) -> DataFrame:
    """Raw table to profile, clean table, saved copy and every analysis table of the notebook."""
    run_dir = f"{output_dir or sinks.default_output_dir(spark)}/notebook/{sinks.new_run_name()}"
    raw = read_employee_records(spark, data_dir)
    audit = {
        "table_profile": profile.table_profile(raw),
        "duplicate_count": profile.duplicate_count(raw),
        "missing_profile": profile.missing_profile(raw),
        "missing_profile_only": profile.missing_profile(raw, only_missing=True),
    }
    c = _saved_clean(spark, raw, run_dir)
    latest = kpi.latest_year_value(c)
    tables = {
        **audit,
        "distinct_profile": profile.distinct_profile(c),
        "describe_numeric": profile.describe_numeric(c),
        "describe_categorical": profile.describe_categorical(c),
        "box_stats": profile.box_stats(c),
        "preview_rows": directory.preview_rows(c),
        "kpi_current": kpi.kpi_current(c),
        "kpi_trend": kpi.kpi_trend(c),
        "cumulative_active": kpi.cumulative_active(c),
        "movement_pivot": movement.movement_pivot(c),
        "reason_counts_by_year": reasons.reason_counts_by_year(c),
        "top_reason_per_year": reasons.top_reason_per_year(c),
        "reason_month_matrix": reasons.reason_month_matrix(c),
        "department_headcount": departments.department_headcount(c, latest),
        "department_projects": departments.department_projects(c, latest),
        "department_workload": departments.department_workload(c),
        "department_turnover": departments.department_turnover(c),
        "workload_vs_turnover": departments.workload_vs_turnover(c),
        "gender_active": demographics.gender_distribution(c, latest, "active"),
        "gender_confirmed_leavers": demographics.gender_distribution(c, latest, "confirmed_leavers"),
        "marital_active": demographics.marital_distribution(c, latest, "active"),
        "marital_confirmed_leavers": demographics.marital_distribution(c, latest, "confirmed_leavers"),
        "age_bands_active": demographics.age_bands_adaptive(c, latest, "active"),
        "age_bands_confirmed_leavers": demographics.age_bands_adaptive(c, latest, "confirmed_leavers"),
        "score_distribution": scores.score_distribution(c, latest),
        "score_summary": scores.score_summary(c, latest),
        "employee_details": directory.employee_details(c, as_of),
    }
    return _write_all(spark, run_dir, tables)


def dashboard_summary_run(spark: SparkSession, data_dir: str, year=None, output_dir: str | None = None,
                          grain: str = "M", as_of=None) -> DataFrame:
    """The dashboard's pass for one year (default: latest event year): cards, trend, breakdowns, directory."""
    run_dir = f"{output_dir or sinks.default_output_dir(spark)}/dashboard/{sinks.new_run_name()}"
    c = _saved_clean(spark, read_employee_records(spark, data_dir), run_dir)
    y = kpi.resolve_year(c, year)
    tables = {
        "kpi_scorecard": kpi.kpi_scorecard(c, year),
        "movement_trend": movement.movement_trend(c, grain),
        "trend_summary": movement.trend_summary(c, grain),
        "peak_periods": movement.peak_periods(c, grain),
        "reason_counts": reasons.reason_counts(c, y),
        "top_category": reasons.top_category(c, y),
        "department_headcount": departments.department_headcount(c, y),
        "department_projects": departments.department_projects(c, y),
        "department_extremes": departments.department_extremes(c, y),
        "score_distribution": scores.score_distribution(c, y),
        "engagement_dense": scores.score_distribution_dense(c, y),
        "score_summary": scores.score_summary(c, y),
        "gender_active": demographics.gender_distribution(c, y, "active"),
        "gender_leavers": demographics.gender_distribution(c, y, "leavers"),
        "cohort_demographics": demographics.cohort_demographics(c, y),
        "age_bands_active": demographics.age_bands_fixed(c, y, "active"),
        "age_bands_leavers": demographics.age_bands_fixed(c, y, "leavers"),
        "marital_active": demographics.marital_distribution(c, y, "active"),
        "marital_leavers": demographics.marital_distribution(c, y, "leavers"),
        "filter_options": directory.filter_options(c),
        "employee_directory": directory.employee_directory(c, as_of=as_of),
    }
    return _write_all(spark, run_dir, tables)
