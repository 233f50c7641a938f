"""Hiring and exit movement: events, calendar periods, gap-filled trends and peaks.

Everything downstream of the scan works on per-period counts, whose size is the
number of calendar periods (a few hundred months), never on employee rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.dates import period_label, period_sequence, period_start
from rosterlens.operators.clean import WITH_CLEAN_SQL

METRICS = ("Hiring", "Turnover")


def movement_events(df: DataFrame) -> DataFrame:
    """One ``Hiring`` event per dated hire and one ``Turnover`` event per dated termination.

    Both events come from one scan through ``inline`` of a two-element array.
    """
    events = F.array(
        F.struct(F.col("DateofHire").alias("EventDate"), F.lit("Hiring").alias("Metric")),
        F.struct(F.col("DateofTermination").alias("EventDate"), F.lit("Turnover").alias("Metric")),
    )
    return (
        df.select("EmpID", "Department", F.inline(events))
        .where(F.col("EventDate").isNotNull())
        .select("EmpID", "EventDate", "Metric", "Department")
    )


def period_labels(events: DataFrame, grain: str = "M") -> DataFrame:
    """Period start and display label for every event."""
    return events.select(
        "EmpID", "EventDate", "Metric",
        period_start("EventDate", grain).alias("period"),
        period_label("EventDate", grain).alias("label"),
    )


def movement_counts(df: DataFrame, grain: str = "M") -> DataFrame:
    """Events per period and metric; periods without events have no row."""
    ev = movement_events(df)
    counts = ev.groupBy(period_start("EventDate", grain).alias("period"), "Metric").agg(
        F.count(F.lit(1)).alias("count"))
    # Keys are never null; stating it keeps the plan the same wherever the counts are
    # reused (a join would otherwise add this filter on one side only).
    return counts.where(F.col("period").isNotNull() & F.col("Metric").isNotNull())


def _spine_from_counts(counts: DataFrame, grain: str) -> DataFrame:
    # Summing the counts too keeps this branch's aggregate identical to the one it
    # is joined back to, so Spark computes the counts once and reuses the exchange.
    bounds = counts.agg(F.min("period").alias("first"), F.max("period").alias("last"), F.sum("count").alias("_n"))
    return bounds.where(F.col("_n") > 0).select(
        F.explode(period_sequence(F.col("first"), F.col("last"), grain)).alias("period"))


def period_spine(df: DataFrame, grain: str = "M") -> DataFrame:
    """Every period start from the first to the last event of either metric; none without events."""
    return _spine_from_counts(movement_counts(df, grain), grain)


def period_metric_grid(spine: DataFrame, metrics=METRICS) -> DataFrame:
    """Every period of the spine paired with every metric, by exploding a literal array (no join)."""
    return spine.select("period", F.explode(F.array(*[F.lit(m) for m in metrics])).alias("Metric"))


def movement_trend(df: DataFrame, grain: str = "M", metric: str | None = None) -> DataFrame:
    """Gap-filled event counts per period and metric.

    The range is the spine of both metrics together, so choosing one metric
    never shortens it.  The grid is the spine exploded with the metric names,
    then left-joined to the counts (both sides hold one row per period).
    """
    if metric is not None and metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS} or None")
    counts = movement_counts(df, grain)
    grid = period_metric_grid(_spine_from_counts(counts, grain), [metric] if metric else METRICS)
    return grid.join(counts, ["period", "Metric"], "left").select(
        "period", "Metric", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def movement_pivot(df: DataFrame) -> DataFrame:
    """Monthly hires and exits side by side, only for months with an event."""
    ev = movement_events(df)
    return ev.groupBy(period_start("EventDate", "M").alias("period")).agg(
        F.count_if(F.col("Metric") == "Hiring").alias("Hiring"),
        F.count_if(F.col("Metric") == "Turnover").alias("Turnover"),
    )


def trend_summary(df: DataFrame, grain: str = "M", metric: str | None = None) -> DataFrame:
    """Total and mean events per period of each metric; empty periods count toward the mean."""
    trend = movement_trend(df, grain, metric)
    return trend.groupBy("Metric").agg(
        F.sum("count").cast("long").alias("total"),
        F.avg(F.col("count").cast("double")).alias("mean"),
    )


def peak_periods(df: DataFrame, grain: str = "M") -> DataFrame:
    """Busiest and quietest period of each metric in the gap-filled trend; the earliest wins ties."""
    trend = movement_trend(df, grain)
    c, p = F.col("count"), F.col("period")
    return trend.groupBy("Metric").agg(
        F.min_by(p, F.struct(-c, p)).alias("max_period"),
        F.max(c).alias("max_count"),
        F.min_by(p, F.struct(c, p)).alias("min_period"),
        F.min(c).alias("min_count"),
    )


# ---------------------------------------------------------------- the same results in DuckDB SQL (monthly grain)


_EVENTS_SQL = WITH_CLEAN_SQL + """,
events AS (
  SELECT EmpID, DateofHire AS EventDate, 'Hiring' AS Metric, Department FROM clean WHERE DateofHire IS NOT NULL
  UNION ALL
  SELECT EmpID, DateofTermination, 'Turnover', Department FROM clean WHERE DateofTermination IS NOT NULL
), counts AS (
  SELECT CAST(date_trunc('month', EventDate) AS DATE) AS period, Metric, count(*) AS count
  FROM events GROUP BY ALL
), spine AS (
  SELECT CAST(unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH)) AS DATE) AS period FROM counts
), trend AS (
  SELECT s.period, m.Metric, coalesce(c.count, 0) AS count
  FROM spine s CROSS JOIN (VALUES ('Hiring'), ('Turnover')) m(Metric)
  LEFT JOIN counts c ON c.period = s.period AND c.Metric = m.Metric
)
"""

MOVEMENT_EVENTS_SQL = _EVENTS_SQL + "SELECT EmpID, EventDate, Metric, Department FROM events"
PERIOD_LABELS_SQL = _EVENTS_SQL + """
SELECT EmpID, EventDate, Metric, CAST(date_trunc('month', EventDate) AS DATE) AS period,
       strftime(EventDate, '%b %Y') AS label
FROM events"""
MOVEMENT_COUNTS_SQL = _EVENTS_SQL + "SELECT period, Metric, count FROM counts"
PERIOD_SPINE_SQL = _EVENTS_SQL + "SELECT period FROM spine"
MOVEMENT_TREND_SQL = _EVENTS_SQL + "SELECT period, Metric, count FROM trend"
MOVEMENT_PIVOT_SQL = _EVENTS_SQL + """
SELECT period, sum(count) FILTER (WHERE Metric = 'Hiring') AS Hiring,
       sum(count) FILTER (WHERE Metric = 'Turnover') AS Turnover
FROM (SELECT * FROM counts UNION ALL SELECT period, m, 0 FROM counts, (VALUES ('Hiring'), ('Turnover')) t(m))
GROUP BY period"""
TREND_SUMMARY_SQL = _EVENTS_SQL + """
SELECT Metric, sum(count) AS total, avg(count) AS mean FROM trend GROUP BY Metric"""
PEAK_PERIODS_SQL = _EVENTS_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Metric ORDER BY count DESC, period) AS hi,
            row_number() OVER (PARTITION BY Metric ORDER BY count, period) AS lo
  FROM trend
)
SELECT a.Metric, a.period AS max_period, a.count AS max_count, b.period AS min_period, b.count AS min_count
FROM ranked a JOIN ranked b ON a.Metric = b.Metric AND a.hi = 1 AND b.lo = 1"""
