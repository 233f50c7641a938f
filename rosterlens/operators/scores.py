"""Performance, engagement and satisfaction scores of active staff."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.measures import SCORE_RANGES, score_bucket
from rosterlens.functions.rounding import nan_to_null
from rosterlens.operators.clean import LATEST_YEAR_SQL, WITH_CLEAN_SQL
from rosterlens.operators.cohorts import active_in


def _measures(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Unpivot the three measures: one row per record and measure, raw value and whole score."""
    rows = F.array(*[
        F.struct(
            F.lit(m).alias("measure"),
            nan_to_null(F.col(m).cast("double")).alias("raw"),
            score_bucket(F.col(m), lo, hi).alias("score"),
        )
        for m, (lo, hi) in SCORE_RANGES.items()
    ])
    return df.select(*keep, F.inline(rows))


def score_buckets(df: DataFrame) -> DataFrame:
    """Whole score per record and measure (ties to even); missing or out-of-range scores have no row."""
    return _measures(df, ("EmpID",)).where(F.col("score").isNotNull()).select("EmpID", "measure", "score")


def score_distribution(df: DataFrame, year) -> DataFrame:
    """Active staff of ``year`` per measure and observed whole score."""
    m = _measures(active_in(df, year)).where(F.col("score").isNotNull())
    return m.groupBy("measure", "score").agg(F.count(F.lit(1)).alias("count"))


def score_distribution_dense(df: DataFrame, year, measure: str = "EngagementSurvey",
                             low: int = 1, high: int = 5) -> DataFrame:
    """One measure's distribution over every whole score from ``low`` to ``high``, zeros included."""
    if measure not in SCORE_RANGES:
        raise ValueError(f"measure must be one of {sorted(SCORE_RANGES)}")
    score = score_bucket(F.col(measure), low, high)
    counts = active_in(df, year).where(score.isNotNull()).groupBy(score.alias("score")).agg(
        F.count(F.lit(1)).alias("count"))
    # The spine holds high - low + 1 rows, fixed by the arguments.
    spine = df.sparkSession.range(low, high + 1).select(F.col("id").cast("int").alias("score"))
    return F.broadcast(spine).join(counts, "score", "left").select(
        "score", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def score_summary(df: DataFrame, year) -> DataFrame:
    """Mean of the raw values and mode of the whole scores of each measure among active staff.

    The mean includes out-of-range values; the mode ties to the smallest score.
    A measure with no values has no row.
    """
    m = _measures(active_in(df, year))
    per_score = m.groupBy("measure", "score").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("raw").alias("n_raw"),
        F.sum("raw").alias("sum_raw"),
    )
    s, n = F.col("score"), F.col("n")
    return (
        per_score.groupBy("measure")
        .agg(
            F.sum("n_raw").alias("n_raw"),
            (F.sum("sum_raw") / F.sum("n_raw")).alias("mean"),
            F.min_by(s, F.when(s.isNotNull(), F.struct(-n, s))).alias("mode"),
            F.max(F.when(s.isNotNull(), n)).alias("mode_count"),
        )
        .where(F.col("n_raw") > 0)
        .select("measure", "mean", F.col("mode").cast("int"), F.col("mode_count").cast("long"))
    )


# ---------------------------------------------------------------- the same results in DuckDB SQL

_SCORES_SQL = WITH_CLEAN_SQL + f""",
active AS (
  SELECT c.* FROM clean c, (SELECT {LATEST_YEAR_SQL} AS y) t
  WHERE year(DateofHire) <= t.y AND (DateofTermination IS NULL OR year(DateofTermination) >= t.y)
    AND lower(EmploymentStatus) = 'active'
), raw_long AS (
  SELECT EmpID, 'PerformanceScore' AS measure, CAST(PerformanceScore AS DOUBLE) AS raw, 1 AS lo, 4 AS hi FROM {{src}}
  UNION ALL SELECT EmpID, 'EngagementSurvey', CASE WHEN isnan(EngagementSurvey) THEN NULL ELSE EngagementSurvey END, 1, 5 FROM {{src}}
  UNION ALL SELECT EmpID, 'EmpSatisfaction', CAST(EmpSatisfaction AS DOUBLE), 1, 5 FROM {{src}}
), scored AS (
  SELECT EmpID, measure, raw,
         CASE WHEN round_even(raw, 0) BETWEEN lo AND hi THEN CAST(round_even(raw, 0) AS INTEGER) END AS score
  FROM raw_long
)
"""

SCORE_BUCKETS_SQL = _SCORES_SQL.format(src="clean") + """
SELECT EmpID, measure, score FROM scored WHERE score IS NOT NULL"""

SCORE_DISTRIBUTION_SQL = _SCORES_SQL.format(src="active") + """
SELECT measure, score, count(*) AS count FROM scored WHERE score IS NOT NULL GROUP BY ALL"""

SCORE_DISTRIBUTION_DENSE_SQL = _SCORES_SQL.format(src="active") + """
SELECT CAST(s.score AS INTEGER) AS score, count(d.score) AS count
FROM range(1, 6) s(score)
LEFT JOIN scored d ON d.measure = 'EngagementSurvey' AND d.score = s.score
GROUP BY s.score"""

SCORE_SUMMARY_SQL = _SCORES_SQL.format(src="active") + """,
modes AS (
  SELECT measure, score, count(*) AS n,
         row_number() OVER (PARTITION BY measure ORDER BY count(*) DESC, score) AS r
  FROM scored WHERE score IS NOT NULL GROUP BY measure, score
), means AS (
  SELECT measure, avg(raw) AS mean, count(raw) AS n_raw FROM scored GROUP BY measure
)
SELECT m.measure, m.mean, o.score AS mode, o.n AS mode_count
FROM means m LEFT JOIN modes o ON o.measure = m.measure AND o.r = 1
WHERE m.n_raw > 0"""
