"""Tables that replace their last run, the CSV handover, redelivered exports and master records, on made-up rows."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from rosterlens.operators import master
from rosterlens.plans import catalog
from rosterlens.schema import RECORD_COLUMNS
from rosterlens.sources import redelivered, sinks
from tests.conftest import assert_same_rows, duck_over

TEXTS = ["a,b", 'say "hi"', "back\\slash", "end\\", '\\"', '"', '""', "line\nfeed", "carriage\rreturn", "both\r\nof them", "\r", "\n", "\r\n",
         " lead", "trail ", " ", "\t", "\x00", "#x", "null", "NaN", " ", "\u0085", "日本", "😀", "﻿x", " ", ' "x" ', "-", "'"]


def new_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_a_plain_read_gives_the_last_run_only(spark):
    out = new_folder()
    sinks.replace_table(spark.range(7), out, "other")
    for n in (3, 5, 0, 2):
        assert sinks.replace_table(spark.range(n), out, "t").count() == n
        plain = spark.read.parquet(sinks.table_folder(out, "t"))
        assert plain.count() == n and plain.columns == ["id"]
    assert spark.read.parquet(sinks.table_folder(out, "other")).count() == 7


def test_a_stopped_run_leaves_the_last_one(spark):
    out = new_folder()
    sinks.replace_table(spark.range(3), out, "t")
    with pytest.raises(Exception, match="made to fail"):
        sinks.replace_table(spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("made to fail")).cast("long")).alias("id")), out, "t")
    assert spark.read.parquet(sinks.table_folder(out, "t")).count() == 3


def test_csv_keeps_every_text(spark):
    rows = [(i, text, 0.1 * i, other) for i, (text, other) in enumerate(zip(TEXTS, TEXTS[::-1]))] + [(98, "", 1e-300, None), (99, None, None, "x")]
    df = spark.createDataFrame(rows, "id int, a string, d double, b string")
    out = new_folder()
    for _ in range(2):
        got = sinks.replace_csv(df.select("a", "id", "d", "b").coalesce(1), out, "c").select("id", "a", "d", "b").collect()
        assert sorted(map(tuple, got)) == [(i, a or None, d, b) for i, a, d, b in rows]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_handover_equals_the_clean_table(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    clean = catalog.clean_records(spark, data_dir)
    expected = clean.select([F.nullif(c, F.lit("")).alias(c) if t == "string" else c for c, t in clean.dtypes])
    got = catalog.clean_csv_handover(spark, data_dir)
    assert got.dtypes == clean.dtypes and got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0


def exports(spark):
    """Five deliveries: b and d repeat a, c differs in one blank, e has the lines of a in another order."""
    content = {"a": ["h", "x", ""], "b": ["h", "x", ""], "c": ["h", "x ", ""], "d": ["h", "x", ""], "e": ["x", "h", ""], "f": ["h"], "g": ["H"]}
    rows = [(name, i, line) for name, lines in content.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows + rows[3:5], "file_name string, line_no long, line string").repartition(5)


@pytest.mark.parametrize("hashes", [None, "0", "length(line)"], ids=["real", "all alike", "lengths"])
def test_redelivered_files_are_told_by_content(spark, hashes):
    got = redelivered.redelivered_exports(exports(spark), hashes and [F.expr(hashes)]).collect()
    assert sorted(map(tuple, got)) == [("b", "a", 3), ("d", "a", 3)]


def test_redelivered_without_lines(spark):
    assert redelivered.redelivered_exports(exports(spark).limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_master_matches_duckdb_over_all_sources(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    combined = catalog.all_source_records(spark, data_dir)
    con = duck_over(data_dir)
    path = new_folder() + "/combined"
    combined.write.parquet(path)
    con.execute(f"CREATE VIEW combined_records AS SELECT * FROM read_parquet('{path}/*.parquet')")
    got = catalog.employee_master(spark, data_dir)
    lists = {c: F.array_join(c, ",").alias(c) for c in ("sources", "conflicts")}
    expected = con.execute(f"SELECT * REPLACE (array_to_string(sources, ',') AS sources, array_to_string(conflicts, ',') AS conflicts) FROM ({master.EMPLOYEE_MASTER_SQL})").fetchdf()
    assert_same_rows(got.select([lists.get(c, F.col(c)) for c in got.columns]).toPandas(), expected)
    without = spark.read.parquet(sinks.table_folder(sinks.default_output_dir(spark), "records_without_id"))
    assert got.agg(F.sum("records")).first()[0] + without.count() == combined.count()


def test_master_names_conflicts(spark):
    rows = [{"EmpID": 1, "Sex": "F", "Zip": "a", "source": "sheet"}, {"EmpID": 1, "Sex": "F ", "State": "MA", "source": "records"}, {"EmpID": None, "source": "sheet"}]
    types = {"EmpID": "long", "source": "string"}
    df = spark.createDataFrame([tuple(r.get(c) for c in ["source", *RECORD_COLUMNS]) for r in rows],
                               ", ".join(f"{c} {types.get(c, 'string')}" for c in ["source", *RECORD_COLUMNS]))
    row = master.employee_master(df).collect()
    assert len(row) == 1 and (row[0].records, row[0].sources, row[0].conflicts) == (2, ["records", "sheet"], ["Sex"])
    assert (row[0].Sex, row[0].Zip, row[0].State) == (None, "a", "MA")


@pytest.mark.parametrize("bits", [master.BITS, master.BITMAP_BITS])
def test_master_leaves_single_records_where_they_are(spark, monkeypatch, bits):
    """Also when most numbers share their bit with others."""
    monkeypatch.setattr(master, "BITS", bits)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fields = [F.lit(None).cast("string").alias(c) for c in RECORD_COLUMNS if c not in ("EmpID", "Zip")]
        once = spark.range(20_000).select(F.lit("records").alias("source"), F.col("id").alias("EmpID"), F.col("id").cast("string").alias("Zip"), *fields)
        got = master.employee_master(once.union(once.where("EmpID % 3 = 0").withColumn("source", F.lit("sheet"))))
        assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
        wrong = F.count_if((F.col("Zip") != F.col("EmpID").cast("string")) | (F.size("sources") != F.col("records")) | (F.size("conflicts") > 0))
        assert tuple(got.agg(F.count("*"), F.sum("records"), wrong).first()) == (20_000, 26_667, 0)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
