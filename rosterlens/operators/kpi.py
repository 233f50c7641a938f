"""Yearly KPIs: headcount, leavers, turnover, tenure and pay.

Every KPI reads one compact *spell summary*: the records grouped by hire year,
termination year and two status flags, with exact integer sums of the hire and
termination dates (as epoch days) and sums of monthly pay.  Its size depends on
the number of calendar years, not of employees, so the single shuffle carries a
few hundred rows whatever the table size, and partial aggregation absorbs any
skew.  Per-year figures are then derived from it:

* on the roll in year Y: hire year <= Y and termination year null or >= Y;
* leavers of Y: termination year = Y, independently of the roll;
* tenure days to the year end: ``sum(term) - sum(hire)`` for groups leaving in
  Y, else ``n * epoch(Y-12-31) - sum(hire)`` -- exact integer arithmetic.

A group contributes to the years of its spell through ``explode(sequence(...))``
over the summary rows, so there is no cross join and no per-year rescan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.functions.dates import epoch_days
from rosterlens.functions.measures import DAYS_PER_YEAR, HOURS_PER_MONTH, as_int
from rosterlens.functions.rounding import percent_of, round_half_even, safe_ratio
from rosterlens.operators.clean import LATEST_YEAR_SQL, WITH_CLEAN_SQL
from rosterlens.operators.cohorts import status_is_active


def _hire_year():
    return F.year("DateofHire")


def _term_year():
    return F.year("DateofTermination")


def _whole():
    """A window over a whole *aggregated* frame (spell summary, per-year KPIs).

    Those frames hold a few hundred rows at most; it is never used on employee rows.
    """
    return Window.partitionBy()


KPI_NAMES = ("active", "leavers", "turnover_rate", "avg_tenure", "avg_monthly_pay")


# ---------------------------------------------------------------- years


def event_years(df: DataFrame) -> DataFrame:
    """Add HireYear and TermYear: calendar years of the two dates, null stays null."""
    return df.withColumns({"HireYear": _hire_year(), "TermYear": _term_year()})


def year_domain(df: DataFrame) -> DataFrame:
    """Distinct calendar years of any non-null hire or termination date."""
    years = df.select(F.explode(F.array(_hire_year(), _term_year())).alias("year"))
    return years.where(F.col("year").isNotNull()).distinct().select(F.col("year").cast("int"))


def latest_year(df: DataFrame) -> DataFrame:
    """One row: the latest event year (the default analysis year) and the latest termination year."""
    return df.agg(
        F.greatest(F.max(_hire_year()), F.max(_term_year())).cast("int").alias("latest_year"),
        F.max(_term_year()).cast("int").alias("latest_term_year"),
    )


def latest_year_value(df: DataFrame) -> int | None:
    """The latest event year of ``df`` as a Python int (None without any date).

    One small aggregate job over the two date columns; the result is a single
    number, so the reports that default to it get a literal year, whose date
    bounds Catalyst folds and pushes into the Parquet scan.
    """
    return latest_year(df).first()["latest_year"]


def resolve_year(df: DataFrame, year):
    """``year`` unchanged, or the latest event year of ``df`` when it is None."""
    return latest_year_value(df) if year is None else year


# ---------------------------------------------------------------- spell summary


def spell_summary(df: DataFrame, by: tuple[str, ...] = (), hours: int = HOURS_PER_MONTH) -> DataFrame:
    """Records grouped by ``by``, hire year, termination year and status flags.

    Null keys are kept: a null hire year still counts as a leaver.
    """
    pay = F.col("PayRate") * F.lit(float(hours))
    return (
        df.groupBy(
            *by,
            _hire_year().alias("HireYear"),
            _term_year().alias("TermYear"),
            status_is_active().alias("active_lower"),
            F.coalesce(F.col("EmploymentStatus") == F.lit("Active"), F.lit(False)).alias("active_exact"),
        )
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(epoch_days("DateofHire")).alias("hire_days"),
            F.sum(epoch_days("DateofTermination")).alias("term_days"),
            F.sum(F.coalesce(pay, F.lit(0.0))).alias("pay_sum"),
            F.sum(pay).alias("pay_known_sum"),
            F.count(pay).alias("pay_known_n"),
        )
    )


def _on_roll(year: Column) -> Column:
    hy, ty = F.col("HireYear"), F.col("TermYear")
    return (hy <= year) & (ty.isNull() | (ty >= year))


def _tenure_days(year: Column) -> Column:
    """Days from hire to the earlier of termination and 31 Dec, summed over a group on the roll."""
    year_end_days = epoch_days(F.make_date(year, F.lit(12), F.lit(31)))
    return F.when(
        F.col("TermYear") == year,
        F.col("term_days") - F.col("hire_days"),
    ).otherwise(F.col("n") * year_end_days - F.col("hire_days"))


def _year_totals(summary: DataFrame, year: Column, prefix: str = "") -> list[Column]:
    on = _on_roll(year)
    return [
        F.coalesce(F.sum(F.when(on, F.col("n"))), F.lit(0)).alias(prefix + "on_roll"),
        F.coalesce(F.sum(F.when(F.col("TermYear") == year, F.col("n"))), F.lit(0)).alias(prefix + "leavers"),
        F.coalesce(F.sum(F.when(on & F.col("active_lower"), F.col("n"))), F.lit(0)).alias(prefix + "active"),
        F.sum(F.when(on, _tenure_days(year))).alias(prefix + "tenure_days"),
        F.sum(F.when(on, F.col("pay_sum"))).alias(prefix + "pay_sum"),
        F.sum(F.when(on, F.col("pay_known_sum"))).alias(prefix + "pay_known_sum"),
        F.coalesce(F.sum(F.when(on, F.col("pay_known_n"))), F.lit(0)).alias(prefix + "pay_known_n"),
    ]


def _with_year(summary: DataFrame, year) -> DataFrame:
    """Attach the analysis year; None takes the latest year of the summary itself."""
    if year is None:
        y = F.greatest(F.max("HireYear").over(_whole()), F.max("TermYear").over(_whole()))
    else:
        y = as_int(year)
    return summary.withColumn("_year", y.cast("int"))


def _avg_tenure(tenure_days: Column, on_roll: Column) -> Column:
    return safe_ratio(tenure_days, on_roll) / F.lit(DAYS_PER_YEAR)


def year_kpis(df: DataFrame, year=None, summary: DataFrame | None = None) -> DataFrame:
    """One row of raw KPI totals for ``year`` (default: the latest event year)."""
    s = _with_year(summary if summary is not None else spell_summary(df), year)
    y = F.col("_year")
    return s.agg(F.first(y).alias("year"), *_year_totals(s, y))


def active_headcount(df: DataFrame, year=None) -> DataFrame:
    """Active headcount: on the roll in ``year`` and status reading ``active`` in any case."""
    return year_kpis(df, year).select(F.col("active").cast("long"))


def leaver_count(df: DataFrame, year=None) -> DataFrame:
    """Records terminated in ``year``, whatever their status or hire date."""
    return year_kpis(df, year).select(F.col("leavers").cast("long"))


def turnover_rate(df: DataFrame, year=None) -> DataFrame:
    """Leavers of ``year`` over everyone on its roll, in percent, half-even to 2 decimals; 0 for an empty roll."""
    k = year_kpis(df, year)
    return k.select(
        F.col("leavers").cast("long"),
        F.col("on_roll").cast("long"),
        percent_of(F.col("leavers"), F.col("on_roll")).alias("turnover_rate"),
    )


def avg_tenure(df: DataFrame, year=None) -> DataFrame:
    """Mean years from hire to the earlier of termination and year end, over the roll; 0 if empty."""
    k = year_kpis(df, year)
    return k.select(_avg_tenure(F.col("tenure_days"), F.col("on_roll")).alias("avg_tenure"))


def avg_monthly_pay(df: DataFrame, year=None, null_as_zero: bool = True) -> DataFrame:
    """Mean monthly pay over the roll of ``year``; null pay counts as 0 unless ``null_as_zero`` is false."""
    k = year_kpis(df, year)
    if null_as_zero:
        value = safe_ratio(F.col("pay_sum"), F.col("on_roll"))
    else:
        value = safe_ratio(F.col("pay_known_sum"), F.col("pay_known_n"))
    return k.select(value.alias("avg_monthly_pay"))


# ---------------------------------------------------------------- all years


def _spell_years(summary: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per-year totals for every year from the first to the last event, gap years included.

    Each summary group yields one row per year of its spell (hire year to
    termination year, or to the last event year when still employed; a group
    terminated before it was hired is on no roll), one row at its hire year and
    one at its termination year.  All three come from a single ``inline`` over
    the summary, so the employee table is scanned once; ``hires + leavers > 0``
    then marks the event years.
    """
    hy, ty, n = F.col("HireYear"), F.col("TermYear"), F.col("n")
    last = F.greatest(F.max(hy).over(_whole()), F.max(ty).over(_whole()))
    s = summary.withColumn("_last", last)
    zero, none_l, none_d = F.lit(0).cast("long"), F.lit(None).cast("long"), F.lit(None).cast("double")

    def row(year, on_roll, hires, leavers, active, tenure, pay):
        return F.struct(year.cast("int").alias("year"), on_roll.cast("long").alias("on_roll"),
                        hires.cast("long").alias("hires"), leavers.cast("long").alias("leavers"),
                        active.cast("long").alias("active"), tenure.cast("long").alias("tenure_days"),
                        pay.cast("double").alias("pay_sum"))

    spell = F.when(hy.isNotNull() & (ty.isNull() | (ty >= hy)),
                   F.sequence(hy, F.coalesce(ty, F.col("_last")))).otherwise(F.array().cast("array<int>"))
    on_roll = F.transform(spell, lambda y: row(y, n, zero, zero, F.when(F.col("active_lower"), n).otherwise(zero),
                                               _tenure_days(y), F.col("pay_sum")))
    events = F.array(row(hy, zero, n, zero, zero, none_l, none_d), row(ty, zero, zero, n, zero, none_l, none_d))
    rows = s.select(*by, F.inline(F.concat(on_roll, events))).where(F.col("year").isNotNull())
    return rows.groupBy(*by, "year").agg(
        *[F.sum(c).alias(c) for c in ("on_roll", "hires", "leavers", "active", "tenure_days", "pay_sum")])


def _is_event_year() -> Column:
    return (F.col("hires") > 0) | (F.col("leavers") > 0)


def _trend_columns(by: tuple[str, ...] = ()) -> list[Column]:
    n, lv = F.col("on_roll"), F.col("leavers")
    return [
        *[F.col(c) for c in by],
        F.col("year").cast("int").alias("year"),
        n.cast("long").alias("on_roll"),
        lv.cast("long").alias("leavers"),
        percent_of(lv, n).alias("turnover_rate"),
        round_half_even(_avg_tenure(F.col("tenure_days"), n), 2).alias("avg_tenure"),
        round_half_even(safe_ratio(F.col("pay_sum"), n), 2).alias("avg_monthly_pay"),
    ]


def kpi_trend(df: DataFrame) -> DataFrame:
    """For every event year: roll size, leavers, turnover rate, average tenure and average monthly pay.

    Years without any hire or termination are absent.  Ratios are rounded half
    to even to 2 decimals and are 0 for an empty roll.
    """
    return _spell_years(spell_summary(df)).where(_is_event_year()).select(_trend_columns())


def department_kpi_trend(df: DataFrame) -> DataFrame:
    """The KPI trend computed separately for each non-null department.

    Years are those of the whole table's year domain; a department appears in a
    year only when it has a record on the roll or leaving then.  The summary
    keeps the null department so that its events still mark event years; a
    window over the per-(department, year) totals -- aggregated rows, a few per
    department and year -- spreads that mark across departments.
    """
    by = ("Department",)
    per_dept = _spell_years(spell_summary(df, by=by), by=by)
    event_year = F.max(_is_event_year().cast("int")).over(Window.partitionBy("year")) > 0
    kept = per_dept.withColumn("_event_year", event_year).where(
        F.col("_event_year") & F.col("Department").isNotNull() & ((F.col("on_roll") > 0) | (F.col("leavers") > 0)))
    return kept.select(_trend_columns(by))


def _kpi_long(per_year: DataFrame) -> DataFrame:
    """Per-year totals to one row per year and KPI, with the dashboard's definitions."""
    n = F.coalesce(F.col("on_roll"), F.lit(0))
    values = F.array(
        F.struct(F.lit("active").alias("kpi"), F.col("active").cast("double").alias("value")),
        F.struct(F.lit("leavers").alias("kpi"), F.col("leavers").cast("double").alias("value")),
        F.struct(F.lit("turnover_rate").alias("kpi"), percent_of(F.col("leavers"), n).alias("value")),
        F.struct(F.lit("avg_tenure").alias("kpi"), _avg_tenure(F.col("tenure_days"), n).alias("value")),
        F.struct(F.lit("avg_monthly_pay").alias("kpi"), safe_ratio(F.col("pay_sum"), n).alias("value")),
    )
    return per_year.select(F.col("year").cast("int").alias("year"), F.inline(values))


def _change(kpi: Column, value: Column, previous: Column) -> Column:
    pct = F.when(previous > 0, (value - previous) * F.lit(100.0) / previous).otherwise(F.lit(0.0))
    return F.when(kpi == "turnover_rate", value - previous).otherwise(pct)


def _direction(kpi: Column, change: Column) -> Column:
    rising_is_bad = kpi.isin("leavers", "turnover_rate")
    return (
        F.when(change == 0, F.lit("neutral"))
        .when(rising_is_bad, F.when(change > 0, F.lit("bad")).otherwise(F.lit("good")))
        .otherwise(F.when(change > 0, F.lit("good")).otherwise(F.lit("bad")))
    )


def year_over_year(df: DataFrame) -> DataFrame:
    """Each KPI for every event year against the calendar year before (even a year with no event)."""
    per_year = _spell_years(spell_summary(df))
    long = _kpi_long(per_year)
    # The frame is gap-free from the first event year on, so the year before any
    # event year is present unless it precedes all events (then every KPI is 0).
    current = _kpi_long(per_year.where(_is_event_year()))
    prev = long.select((F.col("year") + 1).alias("year"), "kpi", F.col("value").alias("previous"))
    out = current.join(prev, ["year", "kpi"], "left").select(
        "year", "kpi", "value", F.coalesce("previous", F.lit(0.0)).alias("previous"))
    return out.withColumn("change", _change(F.col("kpi"), F.col("value"), F.col("previous")))


def kpi_scorecard(df: DataFrame, year=None) -> DataFrame:
    """The five KPI cards of ``year`` (default: latest event year), each against ``year - 1``."""
    s = _with_year(spell_summary(df), year)
    y = F.col("_year")
    t = s.agg(*_year_totals(s, y, "v_"), *_year_totals(s, y - 1, "p_"))

    def kpis(p: str) -> list[Column]:
        n = F.col(p + "on_roll")
        return [
            F.col(p + "active").cast("double"),
            F.col(p + "leavers").cast("double"),
            percent_of(F.col(p + "leavers"), n),
            _avg_tenure(F.col(p + "tenure_days"), n),
            safe_ratio(F.col(p + "pay_sum"), n),
        ]

    rows = F.array(*[
        F.struct(F.lit(k).alias("kpi"), v.alias("value"), p.alias("previous"))
        for k, v, p in zip(KPI_NAMES, kpis("v_"), kpis("p_"))
    ])
    out = t.select(F.inline(rows))
    out = out.withColumn("change", _change(F.col("kpi"), F.col("value"), F.col("previous")))
    return out.withColumn("direction", _direction(F.col("kpi"), F.col("change")))


def kpi_current(df: DataFrame) -> DataFrame:
    """The notebook's headline KPIs.

    active: status exactly ``Active`` with no date test; leavers: of the latest
    termination year; turnover, tenure and pay: of the latest event year, with
    null pay skipped.  Ratios half-even to 2 decimals, 0 for empty denominators.
    """
    s = spell_summary(df)
    s = s.withColumns({
        "_year": F.greatest(F.max("HireYear").over(_whole()), F.max("TermYear").over(_whole())),
        "_term_year": F.max("TermYear").over(_whole()),
    })
    y = F.col("_year")
    t = s.agg(
        F.coalesce(F.sum(F.when(F.col("active_exact"), F.col("n"))), F.lit(0)).alias("exact_active"),
        F.coalesce(F.sum(F.when(F.col("TermYear") == F.col("_term_year"), F.col("n"))), F.lit(0)).alias("latest_leavers"),
        *_year_totals(s, y, "y_"),
    )
    return t.select(
        F.col("exact_active").cast("long").alias("active"),
        F.col("latest_leavers").cast("long").alias("leavers"),
        percent_of(F.col("y_leavers"), F.col("y_on_roll")).alias("turnover_rate"),
        round_half_even(_avg_tenure(F.col("y_tenure_days"), F.col("y_on_roll")), 2).alias("avg_tenure"),
        round_half_even(safe_ratio(F.col("y_pay_known_sum"), F.col("y_pay_known_n")), 2).alias("avg_monthly_pay"),
    )


def cumulative_active(df: DataFrame) -> DataFrame:
    """Per event year: records with status exactly ``Active`` hired in that year or earlier.

    Termination dates are ignored, so the series never falls.  Hired-by counts
    and event markers come from one ``inline`` over the spell summary.
    """
    hy, ty, n = F.col("HireYear"), F.col("TermYear"), F.col("n")
    last = F.greatest(F.max(hy).over(_whole()), F.max(ty).over(_whole()))
    s = spell_summary(df).withColumn("_last", last)
    zero = F.lit(0).cast("long")

    def row(year, active, events):
        return F.struct(year.cast("int").alias("year"), active.cast("long").alias("active"),
                        events.cast("long").alias("events"))

    counted = F.when(F.col("active_exact") & hy.isNotNull(), F.sequence(hy, F.col("_last"))).otherwise(
        F.array().cast("array<int>"))
    hired = F.transform(counted, lambda y: row(y, n, zero))
    rows = F.concat(hired, F.array(row(hy, zero, n), row(ty, zero, n)))
    return (
        s.select(F.inline(rows)).where(F.col("year").isNotNull())
        .groupBy("year").agg(F.sum("active").alias("active"), F.sum("events").alias("events"))
        .where(F.col("events") > 0)
        .select("year", F.col("active").cast("long"))
    )


def roll_by_year(df: DataFrame) -> DataFrame:
    """One row per record and event year in which it was on the roll (an interval join).

    Each record's years are generated with ``sequence`` (a narrow operation) and
    gap years are removed by a semi-join with the year domain.  The domain holds
    distinct calendar years, so it is bounded by the date range and broadcast.
    """
    domain = year_domain(df)
    last = F.lit(latest_year_value(df))
    hy, ty = _hire_year(), _term_year()
    spell = F.when(hy.isNotNull() & (ty.isNull() | (ty >= hy)), F.sequence(hy, F.coalesce(ty, last)))
    rolled = df.select("EmpID", F.explode(spell).alias("year"))
    return rolled.join(F.broadcast(domain), "year", "left_semi").select("EmpID", F.col("year").cast("int"))


# ---------------------------------------------------------------- the same results in DuckDB SQL
# Plain row-by-year statements in DuckDB SQL, written independently of the
# spell-summary plan above, used to test it.


YEAR_DOMAIN_SQL = """
SELECT DISTINCT CAST(y AS INTEGER) AS year FROM (
  SELECT year(DateofHire) AS y FROM employee_records
  UNION ALL SELECT year(DateofTermination) FROM employee_records
) WHERE y IS NOT NULL
"""

LATEST_YEAR_TABLE_SQL = """
SELECT CAST(greatest(max(year(DateofHire)), max(year(DateofTermination))) AS INTEGER) AS latest_year,
       CAST(max(year(DateofTermination)) AS INTEGER) AS latest_term_year
FROM employee_records
"""

_FLAGGED_SQL = WITH_CLEAN_SQL + """,
years AS (
  SELECT DISTINCT y FROM (
    SELECT year(DateofHire) AS y FROM clean UNION ALL SELECT year(DateofTermination) FROM clean
  ) WHERE y IS NOT NULL
), flagged AS (
  SELECT y{by},
         coalesce(year(DateofHire) <= y AND (DateofTermination IS NULL OR year(DateofTermination) >= y), false) AS on_roll,
         coalesce(year(DateofTermination) = y, false) AS has_left,
         least(make_date(CAST(y AS INTEGER), 12, 31), coalesce(DateofTermination, make_date(CAST(y AS INTEGER), 12, 31))) - DateofHire AS served,
         coalesce(PayRate, 0) * 160 AS pay
  FROM years, clean{where}
), totals AS (
  SELECT y{by}, count(*) FILTER (WHERE on_roll) AS n, count(*) FILTER (WHERE has_left) AS l,
         CAST(sum(served) FILTER (WHERE on_roll) AS DOUBLE) AS d,
         sum(pay) FILTER (WHERE on_roll) AS p
  FROM flagged GROUP BY y{by}
)
SELECT {sel}CAST(y AS INTEGER) AS year, n AS on_roll, l AS leavers,
       coalesce(round_even(CAST(l AS DOUBLE) * 100 / nullif(n, 0) * 100, 0) / 100, 0) AS turnover_rate,
       coalesce(round_even(d / nullif(n, 0) / 365.25 * 100, 0) / 100, 0) AS avg_tenure,
       coalesce(round_even(p / nullif(n, 0) * 100, 0) / 100, 0) AS avg_monthly_pay
FROM totals{having}
"""

KPI_TREND_SQL = _FLAGGED_SQL.format(by="", where="", sel="", having="")

DEPARTMENT_KPI_TREND_SQL = _FLAGGED_SQL.format(
    by=", Department", where=" WHERE Department IS NOT NULL", sel="Department, ",
    having=" WHERE n > 0 OR l > 0")

_YEAR_KPIS_SQL = WITH_CLEAN_SQL + """,
k AS (
  SELECT y,
    count(*) FILTER (WHERE on_roll AND lower(EmploymentStatus) = 'active') AS active,
    count(*) FILTER (WHERE year(DateofTermination) = y) AS leavers,
    count(*) FILTER (WHERE on_roll) AS on_roll,
    avg(least(make_date(y, 12, 31), coalesce(DateofTermination, make_date(y, 12, 31))) - DateofHire)
      FILTER (WHERE on_roll) AS days,
    avg(coalesce(PayRate, 0) * 160) FILTER (WHERE on_roll) AS pay,
    avg(PayRate * 160) FILTER (WHERE on_roll) AS pay_known
  FROM (SELECT *, coalesce(year(DateofHire) <= y AND (DateofTermination IS NULL OR year(DateofTermination) >= y), false) AS on_roll
        FROM clean, (SELECT {year} AS y))
  GROUP BY y
)
"""

_LATEST_KPIS_SQL = _YEAR_KPIS_SQL.format(year=LATEST_YEAR_SQL)

ACTIVE_HEADCOUNT_SQL = _LATEST_KPIS_SQL + "SELECT active FROM k"
LEAVER_COUNT_SQL = _LATEST_KPIS_SQL + "SELECT leavers FROM k"
TURNOVER_RATE_SQL = _LATEST_KPIS_SQL + """
SELECT leavers, on_roll, coalesce(round_even(CAST(leavers AS DOUBLE) * 100 / nullif(on_roll, 0) * 100, 0) / 100, 0) AS turnover_rate FROM k"""
AVG_TENURE_SQL = _LATEST_KPIS_SQL + "SELECT coalesce(days / 365.25, 0) AS avg_tenure FROM k"
AVG_MONTHLY_PAY_SQL = _LATEST_KPIS_SQL + "SELECT coalesce(pay, 0) AS avg_monthly_pay FROM k"

_KPI_ROWS_SQL = """
SELECT y, kpi, value FROM (
  SELECT y,
    CAST(active AS DOUBLE) AS active, CAST(leavers AS DOUBLE) AS leavers,
    coalesce(round_even(CAST(leavers AS DOUBLE) * 100 / nullif(on_roll, 0) * 100, 0) / 100, 0) AS turnover_rate,
    coalesce(days / 365.25, 0) AS avg_tenure, coalesce(pay, 0) AS avg_monthly_pay
  FROM k
) UNPIVOT (value FOR kpi IN (active, leavers, turnover_rate, avg_tenure, avg_monthly_pay))
"""

_CHANGE_SQL = """CASE WHEN v.kpi = 'turnover_rate' THEN v.value - p.value
     WHEN p.value > 0 THEN (v.value - p.value) * 100 / p.value ELSE 0 END"""

KPI_SCORECARD_SQL = WITH_CLEAN_SQL + """,
years AS (SELECT {latest} AS y UNION ALL SELECT {latest} - 1),
k AS (
  SELECT y,
    count(*) FILTER (WHERE on_roll AND lower(EmploymentStatus) = 'active') AS active,
    count(*) FILTER (WHERE year(DateofTermination) = y) AS leavers,
    count(*) FILTER (WHERE on_roll) AS on_roll,
    avg(least(make_date(y, 12, 31), coalesce(DateofTermination, make_date(y, 12, 31))) - DateofHire)
      FILTER (WHERE on_roll) AS days,
    avg(coalesce(PayRate, 0) * 160) FILTER (WHERE on_roll) AS pay
  FROM (SELECT *, coalesce(year(DateofHire) <= y AND (DateofTermination IS NULL OR year(DateofTermination) >= y), false) AS on_roll
        FROM clean, years)
  GROUP BY y
), rows AS ({rows})
SELECT v.kpi, v.value, p.value AS previous, {change} AS change,
  CASE WHEN ({change}) = 0 THEN 'neutral'
       WHEN v.kpi IN ('leavers', 'turnover_rate') THEN CASE WHEN ({change}) > 0 THEN 'bad' ELSE 'good' END
       ELSE CASE WHEN ({change}) > 0 THEN 'good' ELSE 'bad' END END AS direction
FROM rows v JOIN rows p ON v.kpi = p.kpi AND p.y = v.y - 1
WHERE v.y = {latest}
""".format(latest=LATEST_YEAR_SQL, rows=_KPI_ROWS_SQL, change=_CHANGE_SQL)

YEAR_OVER_YEAR_SQL = WITH_CLEAN_SQL + """,
domain AS (
  SELECT DISTINCT CAST(y AS INTEGER) AS y FROM (
    SELECT year(DateofHire) AS y FROM clean UNION ALL SELECT year(DateofTermination) FROM clean
  ) WHERE y IS NOT NULL
), years AS (SELECT y FROM domain UNION SELECT y - 1 FROM domain),
k AS (
  SELECT y,
    count(*) FILTER (WHERE on_roll AND lower(EmploymentStatus) = 'active') AS active,
    count(*) FILTER (WHERE year(DateofTermination) = y) AS leavers,
    count(*) FILTER (WHERE on_roll) AS on_roll,
    avg(least(make_date(y, 12, 31), coalesce(DateofTermination, make_date(y, 12, 31))) - DateofHire)
      FILTER (WHERE on_roll) AS days,
    avg(coalesce(PayRate, 0) * 160) FILTER (WHERE on_roll) AS pay
  FROM (SELECT *, coalesce(year(DateofHire) <= y AND (DateofTermination IS NULL OR year(DateofTermination) >= y), false) AS on_roll
        FROM clean, years)
  GROUP BY y
), rows AS ({rows})
SELECT CAST(v.y AS INTEGER) AS year, v.kpi, v.value, p.value AS previous, {change} AS change
FROM rows v JOIN rows p ON v.kpi = p.kpi AND p.y = v.y - 1
WHERE v.y IN (SELECT y FROM domain)
""".format(rows=_KPI_ROWS_SQL, change=_CHANGE_SQL)

KPI_CURRENT_SQL = WITH_CLEAN_SQL + """,
L AS (SELECT {latest} AS y),
T AS (SELECT CAST(max(year(DateofTermination)) AS INTEGER) AS t FROM clean),
roll AS (
  SELECT c.* FROM clean c, L
  WHERE year(DateofHire) <= L.y AND (DateofTermination IS NULL OR year(DateofTermination) >= L.y)
)
SELECT
  (SELECT count(*) FROM clean WHERE EmploymentStatus = 'Active') AS active,
  (SELECT count(*) FROM clean, T WHERE year(DateofTermination) = T.t) AS leavers,
  coalesce(round_even(CAST((SELECT count(*) FROM clean, L WHERE year(DateofTermination) = L.y) AS DOUBLE) * 100
            / nullif((SELECT count(*) FROM roll), 0) * 100, 0) / 100, 0) AS turnover_rate,
  coalesce(round_even((SELECT avg(least(make_date(L.y, 12, 31), coalesce(DateofTermination, make_date(L.y, 12, 31))) - DateofHire)
            FROM roll, L) / 365.25 * 100, 0) / 100, 0) AS avg_tenure,
  coalesce(round_even((SELECT avg(PayRate * 160) FROM roll) * 100, 0) / 100, 0) AS avg_monthly_pay
""".format(latest=LATEST_YEAR_SQL)

CUMULATIVE_ACTIVE_SQL = WITH_CLEAN_SQL + """,
domain AS (
  SELECT DISTINCT CAST(y AS INTEGER) AS y FROM (
    SELECT year(DateofHire) AS y FROM clean UNION ALL SELECT year(DateofTermination) FROM clean
  ) WHERE y IS NOT NULL
)
SELECT d.y AS year, count(c.EmpID) AS active
FROM domain d LEFT JOIN clean c ON c.EmploymentStatus = 'Active' AND year(c.DateofHire) <= d.y
GROUP BY d.y
"""

ROLL_BY_YEAR_SQL = WITH_CLEAN_SQL + """,
domain AS (
  SELECT DISTINCT CAST(y AS INTEGER) AS y FROM (
    SELECT year(DateofHire) AS y FROM clean UNION ALL SELECT year(DateofTermination) FROM clean
  ) WHERE y IS NOT NULL
)
SELECT c.EmpID, d.y AS year
FROM clean c JOIN domain d
  ON year(c.DateofHire) <= d.y AND (c.DateofTermination IS NULL OR year(c.DateofTermination) >= d.y)
"""
