"""Profiling and data quality for any flat table.

Each profile is one aggregation pass whose per-column results are turned into
rows with ``inline``; no column is scanned twice and nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlens.functions.rounding import round_half_even
from rosterlens.operators.clean import WITH_CLEAN_SQL
from rosterlens.schema import NUMERIC_MEASURES, RECORD_FIELDS, TEXT_COLUMNS

DEFAULT_DISTINCT_COLUMNS = ("Sex", "MaritalDesc", "PerformanceScore", "State", "EmploymentStatus")
QUANTILES = (0.25, 0.5, 0.75)


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def _present(df: DataFrame, name: str) -> Column:
    """The value with NaN treated as missing."""
    c = F.col(name)
    return F.when(~F.isnan(c), c) if _is_float(df, name) else c


def table_profile(df: DataFrame) -> DataFrame:
    """Each column's type and non-null (and non-NaN) count, with the table's row and column counts."""
    fields = df.schema.fields
    stats = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(_present(df, f.name)).alias(f"_c{i}") for i, f in enumerate(fields)],
    )
    rows = F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type"),
                 F.col(f"_c{i}").alias("non_null"))
        for i, f in enumerate(fields)
    ])
    return stats.select(F.inline(rows), F.col("_rows").alias("n_rows"),
                        F.lit(len(fields)).cast("int").alias("n_columns"))


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows equal to another row on every column (null equals null, NaN equals NaN); nothing removed.

    Rows are told apart by 128 bits of hashes over all their values and over which of them are null,
    so a shuffle carries a few bytes for each distinct row instead of all its columns.
    """
    values = [v for c in df.columns for v in (F.col(c), F.col(c).isNull())]
    groups = df.groupBy(F.xxhash64(*values), F.xxhash64(F.lit(1), *values)).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicates"))


def missing_profile(df: DataFrame, only_missing: bool = False) -> DataFrame:
    """Missing (null or NaN) values per column, with their percent half-even to 2 decimals (present highest first)."""
    names = df.columns
    stats = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_present(df, c).isNull()).alias(f"_m{i}") for i, c in enumerate(names)],
    )
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").alias("missing_count")) for i, c in enumerate(names)
    ])
    out = stats.select(F.inline(rows), F.col("_rows"))
    pct = F.coalesce(round_half_even(F.try_divide(F.col("missing_count") * F.lit(100.0), F.col("_rows").cast("double")), 2),
                     F.lit(0.0))
    out = out.select("column", "missing_count", pct.alias("missing_percent"))
    return out.where(F.col("missing_count") > 0) if only_missing else out


def _unpivot_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(F.inline(rows))


def distinct_profile(df: DataFrame, columns: Sequence[str] = DEFAULT_DISTINCT_COLUMNS) -> DataFrame:
    """Distinct values (as text, null included) of each chosen column, and how many there are."""
    values = _unpivot_text(df, columns).distinct()
    # One row per chosen column: bounded by the argument list, so it is broadcast.
    per_column = values.groupBy("column").agg(F.count(F.lit(1)).alias("n_distinct"))
    return values.join(F.broadcast(per_column), "column").select("column", "value", "n_distinct")


def describe_numeric(df: DataFrame, columns: Sequence[str] = NUMERIC_MEASURES) -> DataFrame:
    """count, mean, sample std, min, quartiles by linear interpolation and max of each numeric column.

    Exact quartiles use ``percentile``, whose partial aggregation keeps one
    counter per distinct value, so its memory grows with a column's distinct
    values (not its rows); see ``approx_describe_numeric`` for unbounded ones.
    """
    return _describe(df, columns, lambda c: F.percentile(c, list(QUANTILES)))


def approx_describe_numeric(df: DataFrame, columns: Sequence[str] = NUMERIC_MEASURES,
                            accuracy: int = 10000) -> DataFrame:
    """``describe_numeric`` with quantiles from ``percentile_approx`` (rank error about 1/accuracy)."""
    return _describe(df, columns, lambda c: F.percentile_approx(c, list(QUANTILES), accuracy))


def _describe(df: DataFrame, columns: Sequence[str], quantiles) -> DataFrame:
    aggs = []
    for i, c in enumerate(columns):
        v = _present(df, c).cast("double")
        aggs.append(F.struct(
            F.lit(c).alias("column"),
            F.count(v).alias("count"),
            F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"),
            F.min(v).alias("min"),
            quantiles(v).alias("q"),
            F.max(v).alias("max"),
        ).alias(f"_s{i}"))
    stats = df.agg(F.array(*aggs).alias("s")).select(F.inline("s"))
    q = F.col("q")
    return stats.select(
        "column", "count", "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        q[0].cast("double").alias("p25"), q[1].cast("double").alias("p50"), q[2].cast("double").alias("p75"),
        "max",
    )


def describe_categorical(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Per text column: non-null count, distinct count, commonest value (ties to the smallest) and its count."""
    columns = list(columns)
    counts = _unpivot_text(df, columns).where(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("n"))
    per_column = counts.groupBy("column").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("n_unique"),
        F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("top"),
        F.max("n").alias("freq"),
    )
    # Every requested column gets a row, even one with no values.
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("column"))
    zero = F.lit(0).cast("long")
    return F.broadcast(names).join(per_column, "column", "left").select(
        "column",
        F.coalesce("count", zero).alias("count"),
        F.coalesce("n_unique", zero).alias("n_unique"),
        "top",
        F.coalesce("freq", zero).alias("freq"),
    )


def box_stats(df: DataFrame, columns: Sequence[str] = NUMERIC_MEASURES) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier counts of each numeric column; outliers are kept.

    Two passes over an unpivoted (column, value) frame: the quartiles, then the
    whiskers and outliers against fences joined on the column name (one row per
    column, broadcast).
    """
    columns = list(columns)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), _present(df, c).cast("double").alias("value"))
                     for c in columns])
    values = df.select(F.inline(rows))
    quart = values.groupBy("column").agg(F.percentile("value", list(QUANTILES)).alias("q")).select(
        "column", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select("*", (F.col("q1") - 1.5 * iqr).alias("lo"), (F.col("q3") + 1.5 * iqr).alias("hi"))
    v = F.col("value")
    inner = (v >= F.col("lo")) & (v <= F.col("hi"))
    stats = values.where(v.isNotNull()).join(F.broadcast(fences), "column").groupBy("column").agg(
        F.min(F.when(inner, v)).alias("whisker_low"),
        F.max(F.when(inner, v)).alias("whisker_high"),
        F.count_if(~inner).alias("n_outliers"),
    )
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("column"))
    return (
        F.broadcast(names).join(quart, "column", "left").join(stats, "column", "left")
        .select("column", "q1", "median", "q3", "whisker_low", "whisker_high",
                F.coalesce("n_outliers", F.lit(0)).cast("long").alias("n_outliers"))
    )


def _sketch_input(df: DataFrame, name: str) -> Column:
    """A column in a type the HLL sketch takes (int, long, string): dates as day numbers, doubles as text."""
    dtype = df.schema[name].dataType
    value = _present(df, name)
    if isinstance(dtype, T.DateType):
        return F.unix_date(value)
    if isinstance(dtype, (T.IntegerType, T.LongType, T.StringType, T.BinaryType)):
        return value
    return value.cast("string")


def approx_distinct_counts(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct non-null (non-NaN) values of every column.

    One HLL sketch per column (``hll_sketch_agg``, 2^lg_k buckets: about 0.8%
    relative error at the default), merged across tasks in a single aggregation
    whose memory does not grow with the data.  Exact for 0 and 1 distinct values.
    """
    names = df.columns
    def estimate(name: str) -> Column:
        value = _sketch_input(df, name)
        if not isinstance(df.schema[name].dataType, T.StringType):
            return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k))
        has_empty = F.coalesce(F.max((value == "").cast("long")), F.lit(0))  # the sketch passes over empty text
        return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)) + has_empty

    stats = df.agg(*[estimate(c).alias(f"_d{i}")
                     for i, c in enumerate(names)])
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_d{i}").alias("approx_distinct"))
                     for i, c in enumerate(names)])
    return stats.select(F.inline(rows))


# ---------------------------------------------------------------- the same results in DuckDB SQL
# Generated from the record layout so that each column is stated once.


def _q(name: str) -> str:
    return '"' + name + '"'


def _present_sql(name: str, dtype) -> str:
    if isinstance(dtype, T.DoubleType):
        return f"CASE WHEN isnan({_q(name)}) THEN NULL ELSE {_q(name)} END"
    return _q(name)


TABLE_PROFILE_SQL = "\n  UNION ALL ".join(
    f"SELECT '{n}' AS \"column\", '{t.simpleString()}' AS type, count({_present_sql(n, t)}) AS non_null, "
    f"count(*) AS n_rows, {len(RECORD_FIELDS)} AS n_columns FROM employee_records"
    for n, t in RECORD_FIELDS
)

DUPLICATE_COUNT_SQL = "SELECT (SELECT count(*) FROM employee_records) - (SELECT count(*) FROM (SELECT DISTINCT * FROM employee_records)) AS duplicates"

MISSING_PROFILE_SQL = "\n  UNION ALL ".join(
    f"SELECT '{n}' AS \"column\", count(*) - count({_present_sql(n, t)}) AS missing_count, "
    f"coalesce(round_even(CAST(count(*) - count({_present_sql(n, t)}) AS DOUBLE) * 100 / nullif(count(*), 0) * 100, 0) / 100, 0) "
    f"AS missing_percent FROM employee_records"
    for n, t in RECORD_FIELDS
)

DISTINCT_PROFILE_SQL = WITH_CLEAN_SQL + ",\nv AS (" + "\n  UNION ALL ".join(
    f"SELECT DISTINCT '{c}' AS \"column\", CAST({_q(c)} AS VARCHAR) AS value FROM clean" for c in DEFAULT_DISTINCT_COLUMNS
) + """)
SELECT "column", value, count(*) OVER (PARTITION BY "column") AS n_distinct FROM v"""

_NUMERIC_TYPES = {"PayRate": "double", "PerformanceScore": "int", "EngagementSurvey": "double",
                  "EmpSatisfaction": "int", "SpecialProjectsCount": "int"}


def _numeric_value(c: str) -> str:
    if _NUMERIC_TYPES[c] == "double":
        return f"CASE WHEN isnan({_q(c)}) THEN NULL ELSE {_q(c)} END"
    return f"CAST({_q(c)} AS DOUBLE)"


DESCRIBE_NUMERIC_SQL = WITH_CLEAN_SQL + "\n" + "\nUNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT {_numeric_value(c)} AS v FROM clean)"""
    for c in NUMERIC_MEASURES
)

DESCRIBE_CATEGORICAL_SQL = WITH_CLEAN_SQL + ",\nv AS (" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {_q(c)} AS value FROM clean" for c in TEXT_COLUMNS
) + """),
counts AS (SELECT "column", value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value COLLATE C) AS r FROM counts),
names AS (SELECT DISTINCT "column" FROM v)
SELECT names."column", coalesce(sum(c.n), 0) AS count, count(c.value) AS n_unique,
       max(CASE WHEN c.r = 1 THEN c.value END) AS top, coalesce(max(c.n), 0) AS freq
FROM names LEFT JOIN ranked c ON c."column" = names."column"
GROUP BY names."column\""""

BOX_STATS_SQL = WITH_CLEAN_SQL + ",\nv AS (" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {_numeric_value(c)} AS value FROM clean" for c in NUMERIC_MEASURES
) + """),
q AS (
  SELECT "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3 FROM v GROUP BY "column"
), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f."column", f.q1, f.median, f.q3,
       min(v.value) FILTER (WHERE v.value >= f.lo AND v.value <= f.hi) AS whisker_low,
       max(v.value) FILTER (WHERE v.value >= f.lo AND v.value <= f.hi) AS whisker_high,
       count(v.value) FILTER (WHERE v.value < f.lo OR v.value > f.hi) AS n_outliers
FROM f JOIN v ON v."column" = f."column"
GROUP BY f."column", f.q1, f.median, f.q3"""
