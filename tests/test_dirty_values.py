"""Values that are easily read wrongly; all invented for the tests."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlens.functions.csvtext import strip_line_end
from rosterlens.functions.typing import typed_sql, whole_number_sql
from rosterlens.operators.directory import search_name
from rosterlens.operators.profile import approx_distinct_counts
from rosterlens.sources import sinks


def test_one_carriage_return_is_dropped(spark):
    df = spark.createDataFrame([("a\r\r",), ("a\r",), ("a",)], "line string")
    assert [r[0] for r in df.select(strip_line_end(F.col("line"))).collect()] == ["a\r", "a", "a"]


def test_text_that_is_no_number_is_null(spark):
    df = spark.createDataFrame([("12d",), ("1.5f",), ("NaN",), ("12.5",), ("-2.5",)], "x string")
    rows = df.selectExpr(typed_sql("x", T.DoubleType()), whole_number_sql("x", T.IntegerType())).collect()
    assert [tuple(r) for r in rows] == [(None, None), (None, None), (None, None), (12.5, 12), (-2.5, -2)]


def test_names_with_accents_match_word_patterns(spark):
    df = spark.createDataFrame([("José Núñez",), ("Ana Reed",), ("x-y",)], "Employee_Name string")
    assert search_name(df, r"^\w+ \w+$").count() == 2


def test_empty_text_counts_as_a_value(spark):
    df = spark.createDataFrame([("", "", None), ("", "Y", None)], "a string, b string, c string")
    assert [r.approx_distinct for r in approx_distinct_counts(df).collect()] == [1, 2, 0]


def test_line_breaks_in_csv_text_survive(spark, tmp_path):
    rows = [("two\nlines", 1), (' "quoted", and blanks ', 2)]
    df = spark.createDataFrame(rows, "a string, b int")
    assert sorted(map(tuple, sinks.write_table(df, str(tmp_path / "t"), "csv").collect())) == sorted(rows)
