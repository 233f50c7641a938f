"""Sex, marital status and age of a cohort (active staff, leavers or confirmed leavers of a year)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.functions.measures import age_in_year
from rosterlens.functions.rounding import round_half_even
from rosterlens.operators.clean import LATEST_YEAR_SQL, WITH_CLEAN_SQL
from rosterlens.operators.cohorts import active_condition, cohort, left_in_condition

# Fixed five-year bands 20-24 ... 60-64; age 65 falls in the last band.
BAND_STARTS = tuple(range(20, 65, 5))
BAND_LOW, BAND_HIGH = 20, 65


def _band_label(start: Column) -> Column:
    return F.concat(start.cast("string"), F.lit("-"), (start + 4).cast("string"))


def gender_distribution(df: DataFrame, year, which: str = "active") -> DataFrame:
    """Count and share of each recorded sex value in the cohort."""
    counts = cohort(df, year, which).where(F.col("Sex").isNotNull()).groupBy("Sex").agg(
        F.count(F.lit(1)).alias("count"))
    # The window runs over the aggregated rows: one per distinct sex value.
    total = F.sum("count").over(Window.partitionBy())
    return counts.select("Sex", "count", (F.col("count") * F.lit(100.0) / total).alias("percent"))


def _majority(male: Column, female: Column, known: Column) -> list[Column]:
    is_male = male > female
    count = F.when(is_male, male).otherwise(female)
    return [
        F.when(known > 0, F.when(is_male, F.lit("Male")).otherwise(F.lit("Female"))).alias("Sex"),
        F.when(known > 0, count).alias("count"),
        F.when(known > 0, round_half_even(count * F.lit(100.0) / known, 1)).alias("percent"),
    ]


def gender_majority(df: DataFrame, year, which: str = "active") -> DataFrame:
    """``Male`` when strictly more men than women, else ``Female``, with the share of all known values."""
    t = cohort(df, year, which).agg(
        F.count_if(F.col("Sex") == "Male").alias("male"),
        F.count_if(F.col("Sex") == "Female").alias("female"),
        F.count("Sex").alias("known"),
    )
    return t.where(F.col("known") > 0).select(*_majority(F.col("male"), F.col("female"), F.col("known")))


def marital_distribution(df: DataFrame, year, which: str = "active") -> DataFrame:
    """Count per marital status in the cohort (present smallest first)."""
    return cohort(df, year, which).where(F.col("MaritalDesc").isNotNull()).groupBy("MaritalDesc").agg(
        F.count(F.lit(1)).alias("count"))


def age_distribution(df: DataFrame, year, which: str = "active", width: int = 1) -> DataFrame:
    """Histogram of age in ``year`` (by birth year) with bins of ``width`` years."""
    if width < 1:
        raise ValueError("width must be a positive integer")
    age = age_in_year(F.col("DOB"), year)
    bin_ = (F.floor(age / F.lit(width)) * F.lit(width)).cast("int")
    return cohort(df, year, which).where(age.isNotNull()).groupBy(bin_.alias("age")).agg(
        F.count(F.lit(1)).alias("count"))


def _fixed_band(age: Column) -> Column:
    return F.when(age.between(BAND_LOW, BAND_HIGH), F.least(F.floor(age / 5) * 5, F.lit(BAND_STARTS[-1])).cast("int"))


def _band_counts(band: Column) -> Column:
    """Array of (band_start, label, count) structs for the nine fixed bands, as aggregates."""
    return F.array(*[
        F.struct(F.lit(b).alias("band_start"), F.lit(f"{b}-{b + 4}").alias("label"),
                 F.count_if(band == F.lit(b)).alias("count"))
        for b in BAND_STARTS
    ])


def age_bands_fixed(df: DataFrame, year, which: str = "active") -> DataFrame:
    """The nine five-year bands from 20 to 65 with counts, zeros included; 65 counts in 60-64."""
    band = _fixed_band(age_in_year(F.col("DOB"), year))
    return cohort(df, year, which).agg(_band_counts(band).alias("bands")).select(F.inline("bands"))


def age_bands_adaptive(df: DataFrame, year, which: str = "active") -> DataFrame:
    """Half-open five-year bands spanning the cohort's own ages (20 to 65 when there are none)."""
    age = age_in_year(F.col("DOB"), year)
    counts = cohort(df, year, which).where(age.isNotNull()).groupBy(
        (F.floor(age / 5) * 5).cast("int").alias("band_start")).agg(F.count(F.lit(1)).alias("count")).where(
        F.col("band_start").isNotNull())
    # Summing the counts keeps this aggregate identical to the joined one, so the counts are computed once.
    bounds = counts.agg(
        F.coalesce(F.min("band_start"), F.lit(BAND_LOW)).alias("lo"),
        F.coalesce(F.max("band_start"), F.lit(BAND_HIGH)).alias("hi"),
        F.sum("count").alias("_n"),
    )
    spine = bounds.where(F.coalesce(F.col("_n"), F.lit(0)) >= 0).select(F.explode(F.sequence("lo", "hi", F.lit(5))).alias("band_start"))
    return spine.join(counts, "band_start", "left").select(
        "band_start", (F.col("band_start") + 5).alias("band_end"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def _modal_band(bands: Column) -> Column:
    """The fullest band of an array of band structs; the youngest wins ties."""
    ranked = F.array_sort(F.transform(bands, lambda b: F.struct(
        (-b["count"]).alias("neg"), b["band_start"].alias("start"), b["label"].alias("label"),
        b["count"].alias("count"))))
    return ranked[0]


def modal_age_band(df: DataFrame, year, which: str = "active") -> DataFrame:
    """Fullest fixed age band of the cohort (``20-24`` with 0 if no age is in range); no row for an empty cohort."""
    band = _fixed_band(age_in_year(F.col("DOB"), year))
    t = cohort(df, year, which).agg(F.count(F.lit(1)).alias("size"), _band_counts(band).alias("bands"))
    top = _modal_band(F.col("bands"))
    return t.where(F.col("size") > 0).select(top["label"].alias("label"), top["count"].cast("long").alias("count"))


def cohort_demographics(df: DataFrame, year) -> DataFrame:
    """One summary line per cohort of ``year`` (``active`` and ``leavers``).

    A record may belong to both cohorts, so rows are tagged with an array of
    cohort names and exploded; everything else is two levels of aggregation
    over (cohort, marital status, sex, band) counts.
    """
    tags = F.array(F.when(active_condition(year), F.lit("active")),
                   F.when(left_in_condition(year), F.lit("leavers")))
    tagged = df.select(F.explode(tags).alias("cohort"), "MaritalDesc", "Sex",
                       _fixed_band(age_in_year(F.col("DOB"), year)).alias("band")).where(
        F.col("cohort").isNotNull())
    cells = tagged.groupBy("cohort", "MaritalDesc", "Sex", "band").agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    per_cohort = cells.groupBy("cohort").agg(
        F.sum(n).alias("size"),
        F.sum(F.when(F.col("Sex") == "Male", n).otherwise(0)).alias("male"),
        F.sum(F.when(F.col("Sex") == "Female", n).otherwise(0)).alias("female"),
        F.sum(F.when(F.col("Sex").isNotNull(), n).otherwise(0)).alias("known"),
        F.array(*[
            F.struct(F.lit(b).alias("band_start"), F.lit(f"{b}-{b + 4}").alias("label"),
                     F.coalesce(F.sum(F.when(F.col("band") == b, n)), F.lit(0)).alias("count"))
            for b in BAND_STARTS
        ]).alias("bands"),
    )
    # No filter on the marital status here, so both branches share one computation of ``cells``.
    m = F.col("MaritalDesc")
    marital = (
        cells.groupBy("cohort", "MaritalDesc").agg(F.sum(n).alias("n"))
        .groupBy("cohort").agg(
            F.min_by(m, F.when(m.isNotNull(), F.struct(-F.col("n"), m))).alias("marital"),
            F.max(F.when(m.isNotNull(), F.col("n"))).alias("marital_count"))
    )
    names = df.sparkSession.range(1).select(F.explode(F.array(F.lit("active"), F.lit("leavers"))).alias("cohort"))
    joined = names.join(per_cohort, "cohort", "left").join(marital, "cohort", "left")
    size = F.coalesce(F.col("size"), F.lit(0))
    sex_cols = _majority(F.col("male"), F.col("female"), F.coalesce(F.col("known"), F.lit(0)))
    top = _modal_band(F.col("bands"))
    return joined.select(
        "cohort",
        size.cast("long").alias("size"),
        sex_cols[0].alias("majority_sex"),
        sex_cols[2].alias("majority_percent"),
        F.when(size > 0, top["label"]).alias("age_band"),
        F.when(size > 0, top["count"]).cast("long").alias("age_band_count"),
        "marital",
        F.col("marital_count").cast("long"),
    )


# ---------------------------------------------------------------- the same results in DuckDB SQL (active cohort of the latest year)

_COHORT_SQL = WITH_CLEAN_SQL + f""",
y AS (SELECT {LATEST_YEAR_SQL} AS y),
cohort AS (
  SELECT c.*, y.y - year(c.DOB) AS age FROM clean c, y
  WHERE year(DateofHire) <= y.y AND (DateofTermination IS NULL OR year(DateofTermination) >= y.y)
    AND lower(EmploymentStatus) = 'active'
), bands AS (
  SELECT b.band_start, CAST(b.band_start AS VARCHAR) || '-' || CAST(b.band_start + 4 AS VARCHAR) AS label,
         count(c.age) AS count
  FROM range(20, 65, 5) b(band_start)
  LEFT JOIN cohort c ON c.age BETWEEN 20 AND 65 AND least(floor(c.age / 5) * 5, 60) = b.band_start
  GROUP BY b.band_start
)
"""

GENDER_DISTRIBUTION_SQL = _COHORT_SQL + """
SELECT Sex, count(*) AS count, count(*) * 100.0 / sum(count(*)) OVER () AS percent
FROM cohort WHERE Sex IS NOT NULL GROUP BY Sex"""

GENDER_MAJORITY_SQL = _COHORT_SQL + """,
t AS (SELECT count(*) FILTER (WHERE Sex = 'Male') AS m, count(*) FILTER (WHERE Sex = 'Female') AS f,
             count(Sex) AS k FROM cohort)
SELECT CASE WHEN m > f THEN 'Male' ELSE 'Female' END AS Sex,
       CASE WHEN m > f THEN m ELSE f END AS count,
       round_even(CAST(CASE WHEN m > f THEN m ELSE f END AS DOUBLE) * 100 / k * 10, 0) / 10 AS percent
FROM t WHERE k > 0"""

MARITAL_DISTRIBUTION_SQL = _COHORT_SQL + """
SELECT MaritalDesc, count(*) AS count FROM cohort WHERE MaritalDesc IS NOT NULL GROUP BY MaritalDesc"""

AGE_DISTRIBUTION_SQL = _COHORT_SQL + """
SELECT CAST(age AS INTEGER) AS age, count(*) AS count FROM cohort WHERE age IS NOT NULL GROUP BY age"""

AGE_BANDS_FIXED_SQL = _COHORT_SQL + """
SELECT CAST(band_start AS INTEGER) AS band_start, label, count FROM bands"""

AGE_BANDS_ADAPTIVE_SQL = _COHORT_SQL + """,
lim AS (SELECT CAST(floor(coalesce(min(age), 20) / 5) * 5 AS INTEGER) AS lo,
               CAST((floor(coalesce(max(age), 65) / 5) + 1) * 5 AS INTEGER) AS hi FROM cohort)
SELECT CAST(b.band_start AS INTEGER) AS band_start, CAST(b.band_start + 5 AS INTEGER) AS band_end,
       count(c.age) AS count
FROM lim, range(lim.lo, lim.hi, 5) b(band_start)
LEFT JOIN cohort c ON c.age >= b.band_start AND c.age < b.band_start + 5
GROUP BY b.band_start"""

MODAL_AGE_BAND_SQL = _COHORT_SQL + """
SELECT label, count FROM bands WHERE (SELECT count(*) FROM cohort) > 0
ORDER BY count DESC, band_start LIMIT 1"""

COHORT_DEMOGRAPHICS_SQL = WITH_CLEAN_SQL + f""",
y AS (SELECT {LATEST_YEAR_SQL} AS y),
tagged AS (
  SELECT 'active' AS cohort, c.*, y.y - year(c.DOB) AS age FROM clean c, y
  WHERE year(DateofHire) <= y.y AND (DateofTermination IS NULL OR year(DateofTermination) >= y.y)
    AND lower(EmploymentStatus) = 'active'
  UNION ALL
  SELECT 'leavers', c.*, y.y - year(c.DOB) FROM clean c, y WHERE year(DateofTermination) = y.y
), names AS (SELECT * FROM (VALUES ('active'), ('leavers')) v(cohort)),
sex AS (
  SELECT cohort, count(*) AS size, count(*) FILTER (WHERE Sex = 'Male') AS m,
         count(*) FILTER (WHERE Sex = 'Female') AS f, count(Sex) AS k
  FROM tagged GROUP BY cohort
), bands AS (
  SELECT n.cohort, b.band_start, count(t.age) AS count,
         row_number() OVER (PARTITION BY n.cohort ORDER BY count(t.age) DESC, b.band_start) AS r
  FROM names n CROSS JOIN range(20, 65, 5) b(band_start)
  LEFT JOIN tagged t ON t.cohort = n.cohort AND t.age BETWEEN 20 AND 65
       AND least(floor(t.age / 5) * 5, 60) = b.band_start
  GROUP BY n.cohort, b.band_start
), marital AS (
  SELECT cohort, MaritalDesc, count(*) AS n,
         row_number() OVER (PARTITION BY cohort ORDER BY count(*) DESC, MaritalDesc COLLATE C) AS r
  FROM tagged WHERE MaritalDesc IS NOT NULL GROUP BY cohort, MaritalDesc
)
SELECT n.cohort, coalesce(s.size, 0) AS size,
  CASE WHEN s.k > 0 THEN CASE WHEN s.m > s.f THEN 'Male' ELSE 'Female' END END AS majority_sex,
  CASE WHEN s.k > 0 THEN round_even(CAST(greatest(s.m, s.f) AS DOUBLE) * 100 / s.k * 10, 0) / 10 END AS majority_percent,
  CASE WHEN coalesce(s.size, 0) > 0 THEN CAST(b.band_start AS VARCHAR) || '-' || CAST(b.band_start + 4 AS VARCHAR) END AS age_band,
  CASE WHEN coalesce(s.size, 0) > 0 THEN b.count END AS age_band_count,
  m.MaritalDesc AS marital, m.n AS marital_count
FROM names n
LEFT JOIN sex s ON s.cohort = n.cohort
LEFT JOIN bands b ON b.cohort = n.cohort AND b.r = 1
LEFT JOIN marital m ON m.cohort = n.cohort AND m.r = 1"""
