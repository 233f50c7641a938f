"""Exit risks: fair, calibrated, and blind to what happened later."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from rosterlens.operators import exit_risk
from rosterlens.plans import catalog
from rosterlens.sources import sinks


def new_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def records(spark, small_dir):
    return catalog.clean_records(spark, small_dir)


def test_scores_and_saved_parts(spark, records):
    out = new_folder()
    scored = exit_risk.run_exit_risk(records, 2023, out).toPandas()
    expected = records.where("DateofHire < '2023-01-01' and coalesce(DateofTermination >= '2023-01-01', true)").toPandas()
    assert sorted(scored.EmpID) == sorted(expected.EmpID) and scored.exited.sum() == (expected.DateofTermination.astype(str).str[:4] == "2023").sum()
    assert scored.exit_risk.between(0, 1).all()
    report = spark.read.parquet(sinks.table_folder(out, "exit_risk_quality")).first()
    assert report.squared_error <= 1.05 * report.constant_squared_error + 0.001
    values = spark.read.parquet(sinks.table_folder(out, "exit_risk_influences")).toPandas()
    assert set(values.attribute) == set(exit_risk.ATTRIBUTES)
    saved = [r for r in sinks.committed_children(spark, f"{out}/exit_risk_model", "run=", marker="metadata")]
    again = exit_risk.score_staff(records, 2023, PipelineModel.load(saved[0])).toPandas()
    assert sorted(again.exit_risk) == sorted(scored.exit_risk)


def test_later_events_change_no_score(spark, records):
    later = F.col("DateofTermination") >= "2023-01-01"
    changed = records.withColumns({
        "DateofTermination": F.when(later | (F.col("DateofTermination").isNull() & (F.col("EmpID") % 3 == 0)), F.lit("2023-02-01").cast("date")).otherwise(F.col("DateofTermination")),
        "TermReason": F.lit("changed"), "EmploymentStatus": F.lit("changed")})
    one, two = (exit_risk.run_exit_risk(df, 2023, new_folder()).toPandas().sort_values(["EmpID", "exit_risk"]) for df in (records, changed))
    assert two.exited.sum() > one.exited.sum()
    assert one.EmpID.tolist() == two.EmpID.tolist() and one.exit_risk.tolist() == pytest.approx(two.exit_risk.tolist(), abs=2e-6)


def test_risk_follows_an_attribute(spark, records):
    """Made-up records in which only one department loses people, a third of them every year."""
    base = records.limit(1).drop("EmpID", "DateofHire", "DateofTermination", "Department")
    rows = [(i, "Leaves" if i % 2 else "Stays", f"{2015 + i % 7}-03-01", f"{2016 + i % 7}-06-01" if i % 6 == 1 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "EmpID long, Department string, h string, t string").selectExpr(
        "EmpID", "Department", "date(h) as DateofHire", "date(t) as DateofTermination").crossJoin(base).select(records.columns)
    out = new_folder()
    means = dict(exit_risk.run_exit_risk(df, 2021, out).join(df.select("EmpID", "Department"), "EmpID").groupBy("Department").agg(F.avg("exit_risk")).collect())
    assert means["Stays"] < 0.01 < 0.05 < means["Leaves"]
    influence = dict(spark.read.parquet(sinks.table_folder(out, "exit_risk_influences")).groupBy("attribute").agg(F.max("influence")).collect())
    assert influence["department"] > influence["position"]


def test_without_history_or_staff(spark, records):
    assert exit_risk.run_exit_risk(records.limit(0), None, new_folder()).count() == 0
    stayed = records.withColumn("DateofTermination", F.lit(None).cast("date"))
    assert {r.exit_risk for r in exit_risk.run_exit_risk(stayed, 2023, new_folder()).select("exit_risk").distinct().collect()} == {0.0}
