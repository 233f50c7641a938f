"""Wide rows stay where they are; shuffles carry only what tells rows apart."""

from rosterlens.operators import profile
from rosterlens.plans import runs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_duplicates_are_counted_without_shuffling_their_columns(spark):
    nan = float("nan")
    rows = [("a", None, 1.0), (None, "a", 1.0), ("a", None, 1.0), (None, None, nan), (None, None, nan), (None, None, None), ("a", "", 0.0), ("a", "", -0.0), ("", "a", 0.0)]
    got = profile.duplicate_count(spark.createDataFrame(rows, "wide string, other string, x double").repartition(3))
    assert got.collect()[0].duplicates == 3
    assert "keys=[wide" not in plan_of(got)


def test_the_notebook_run_counts_duplicates_in_the_same_way(spark, small_dir, monkeypatch):
    counted = []
    monkeypatch.setattr(runs, "_write_all", lambda spark, run_dir, tables: counted.append(tables["duplicate_count"]))
    runs.notebook_analysis_run(spark, small_dir)
    first = spark.read.parquet(f"{small_dir}/employee_records.parquet").columns[0]
    assert f"keys=[{first}" not in plan_of(counted[0])
