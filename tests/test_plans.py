"""Plan shape and invariants: no Python in the plans, pruned and pushed scans, one scan per KPI report."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rosterlens.operators import cohorts, kpi, movement
from rosterlens.plans import catalog
from rosterlens.sources.records import read_employee_records
from rosterlens.operators.clean import clean_employees
from tests.conftest import assert_same_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")

BATCH_REPORTS = [
    "kpi_trend", "department_kpi_trend", "kpi_scorecard", "kpi_current", "year_over_year", "cumulative_active",
    "roll_by_year", "movement_trend", "peak_periods", "describe_numeric", "describe_categorical", "box_stats",
    "duplicate_count", "missing_profile", "reason_month_matrix", "top_reason_per_year", "workload_vs_turnover",
    "department_extremes", "score_summary", "cohort_demographics", "employee_directory", "filter_options",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_no_python_evaluation(spark, small_dir, name):
    plan = _plan(getattr(catalog, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_kpi_trend_scans_once_and_prunes_columns(spark, small_dir):
    plan = _plan(catalog.kpi_trend(spark, small_dir))
    assert plan.count("FileScan parquet") == 1, plan
    read_schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert set(read_schema.replace("struct<", "").rstrip(">").split(",")) == {
        "PayRate:double", "DateofHire:date", "DateofTermination:date", "EmploymentStatus:string"}


def test_literal_year_filters_reach_the_scan(spark, small_dir):
    df = cohorts.active_in(clean_employees(read_employee_records(spark, small_dir)), 2020)
    plan = _plan(df)
    pushed = plan.split("PushedFilters: ", 1)[1].split("]", 1)[0]
    assert "DateofHire" in pushed and "DateofTermination" in pushed, pushed


def test_movement_trend_sums_to_event_count(spark, small_dir):
    c = clean_employees(read_employee_records(spark, small_dir))
    events = {r.Metric: r["count"] for r in movement.movement_events(c).groupBy("Metric").count().collect()}
    for grain in ("M", "Q", "Y"):
        trend = movement.movement_trend(c, grain)
        totals = {r.Metric: r.total for r in trend.groupBy("Metric").agg(F.sum("count").alias("total")).collect()}
        assert totals == events
        periods = trend.select("period").distinct().count()
        assert periods == movement.period_spine(c, grain).count()


def test_cumulative_active_never_falls(spark, small_dir):
    rows = catalog.cumulative_active(spark, small_dir).orderBy("year").collect()
    assert all(a.active <= b.active for a, b in zip(rows, rows[1:]))


def test_repartitioning_changes_nothing(spark, small_dir):
    c = clean_employees(read_employee_records(spark, small_dir))
    shuffled = c.repartition(5, "Department")
    for op in (kpi.kpi_trend, kpi.year_over_year, kpi.department_kpi_trend):
        assert_same_rows(op(shuffled).toPandas(), op(c).toPandas())


def test_kpi_trend_agrees_with_single_year_kpis(spark, small_dir):
    c = clean_employees(read_employee_records(spark, small_dir))
    trend = {r.year: r for r in kpi.kpi_trend(c).collect()}
    for year in sorted(trend)[-3:]:
        t = kpi.turnover_rate(c, year).first()
        assert (t.leavers, t.on_roll, t.turnover_rate) == (trend[year].leavers, trend[year].on_roll, trend[year].turnover_rate)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_approx_distinct_within_ten_percent(spark, request, folder):
    from rosterlens.operators.profile import approx_distinct_counts
    raw = read_employee_records(spark, request.getfixturevalue(folder))
    got = {r.column: r.approx_distinct for r in approx_distinct_counts(raw).collect()}
    for c in raw.columns:
        v = F.col(c)
        if dict(raw.dtypes)[c] == "double":
            v = F.when(~F.isnan(v), v)
        exact = raw.select(v.alias("v")).where(F.col("v").isNotNull()).distinct().count()
        if exact <= 1:
            assert got[c] == exact, c
        else:
            assert abs(got[c] - exact) <= 0.1 * exact, (c, got[c], exact)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_approx_quartiles_within_rank_bound(spark, request, folder):
    from rosterlens.operators.profile import approx_describe_numeric
    from rosterlens.schema import NUMERIC_MEASURES
    c = clean_employees(read_employee_records(spark, request.getfixturevalue(folder)))
    got = {r.column: r for r in approx_describe_numeric(c).collect()}
    for name in NUMERIC_MEASURES:
        v = F.col(name).cast("double")
        values = sorted(r.v for r in c.select(F.when(~F.isnan(v), v).alias("v")).where("v IS NOT NULL").collect())
        n = len(values)
        assert got[name]["count"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            target = (n - 1) * q
            ranks = [i for i, x in enumerate(values) if x == got[name][col]]
            assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * n, (name, col)


@pytest.mark.parametrize("name", ["load_sheet_exports", "load_workbooks", "combined_kpi_trend", "table_profile",
                                  "missing_profile", "describe_numeric", "cohort_demographics", "employee_directory"])
def test_generated_code_compiles(spark, small_dir, name):
    """With fallback off, a stage whose generated code fails to compile raises instead of running interpreted."""
    previous = spark.conf.get("spark.sql.codegen.fallback")
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        if name == "load_sheet_exports":
            from rosterlens.sources.records import read_table
            from rosterlens.sources.sheets import load_sheet_exports
            records, bad = load_sheet_exports(read_table(spark, small_dir, "sheet_lines"))
            records.write.format("noop").mode("overwrite").save()
            bad.write.format("noop").mode("overwrite").save()
        else:
            getattr(catalog, name)(spark, small_dir).write.format("noop").mode("overwrite").save()
    finally:
        spark.conf.set("spark.sql.codegen.fallback", previous)


@pytest.mark.parametrize("name", ["manager_headcount", "department_headcount", "department_turnover",
                                  "workload_vs_turnover", "reason_counts", "marital_distribution",
                                  "score_distribution", "kpi_trend", "department_kpi_trend"])
def test_skewed_keys_aggregate_before_the_shuffle(spark, small_dir, name):
    """Every hash shuffle of these reports carries partial aggregates, never raw rows of a hot key."""
    plan = _plan(getattr(catalog, name)(spark, small_dir))
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            below = "\n".join(lines[i + 1:i + 3])
            assert "HashAggregate" in below and "partial_" in below, (name, line, below)
