"""The whole runs write every table they list, each equal to the report computed on its own."""

from __future__ import annotations

import tempfile

from rosterlens.plans import catalog, runs
from tests.conftest import assert_same_rows


def _tables(manifest):
    return {r.table: (r.rows, r.path) for r in manifest.collect()}


def test_notebook_run(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    written = _tables(runs.notebook_analysis_run(spark, small_dir, output_dir=out))
    assert {"table_profile", "missing_profile", "describe_numeric", "kpi_trend", "kpi_current",
            "employee_details", "score_summary", "reason_month_matrix"} <= set(written)
    for name in ("kpi_trend", "kpi_current", "describe_numeric", "top_reason_per_year", "workload_vs_turnover"):
        rows, path = written[name]
        expected = getattr(catalog, name)(spark, small_dir).toPandas()
        assert rows == len(expected)
        assert_same_rows(spark.read.parquet(path).toPandas(), expected)


def test_dashboard_run(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    written = _tables(runs.dashboard_summary_run(spark, small_dir, output_dir=out))
    for name in ("kpi_scorecard", "movement_trend", "department_extremes", "cohort_demographics", "score_summary"):
        rows, path = written[name]
        expected = getattr(catalog, name)(spark, small_dir).toPandas()
        assert rows == len(expected)
        assert_same_rows(spark.read.parquet(path).toPandas(), expected)
    rows, _ = written["employee_directory"]
    assert rows == catalog.directory_count(spark, small_dir).first()["count"]


def test_only_finished_runs_are_read(spark, small_dir):
    import os

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    manifest = runs.dashboard_summary_run(spark, small_dir, output_dir=out)
    # A run that stopped half-way: a table written, no manifest.
    os.makedirs(f"{out}/dashboard/run=99999999T999999999-stopped/kpi_scorecard")
    latest = runs.latest_complete_run(spark, f"{out}/dashboard")
    assert sorted(r.table for r in latest.collect()) == sorted(r.table for r in manifest.collect())
