"""Per-employee measures: tenure, pay, age and whole-number scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlens.functions.dates import year_end
from rosterlens.functions.rounding import nan_to_null, round_half_even

HOURS_PER_MONTH = 160
DAYS_PER_YEAR = 365.25

# Whole-number score ranges of the three score measures, inclusive.
SCORE_RANGES: dict[str, tuple[int, int]] = {
    "PerformanceScore": (1, 4),
    "EngagementSurvey": (1, 5),
    "EmpSatisfaction": (1, 5),
}


def as_date(value) -> Column:
    """A date Column from a Column, a ``datetime.date`` or ISO text; None means today."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("date")


def as_int(value) -> Column:
    """An integer Column from a Column, an int, or None (a null year)."""
    if isinstance(value, Column):
        return value
    return F.lit(None).cast("int") if value is None else F.lit(int(value))


def tenure_to_date(hire: Column, term: Column, as_of, days_per_year: float = DAYS_PER_YEAR) -> Column:
    """Years from hire to termination, or to ``as_of`` when still employed; null without a hire date."""
    end = F.coalesce(term, as_date(as_of))
    return F.datediff(end, hire).cast("double") / F.lit(float(days_per_year))


def tenure_at_year_end(hire: Column, term: Column, year, days_per_year: float = DAYS_PER_YEAR) -> Column:
    """Years from hire to the earlier of termination and 31 December of ``year``.

    ``least`` skips null, so a record without a termination date runs to the year end.
    Negative spans (hire after the end, or termination before hire) are kept.
    """
    end = F.least(term, year_end(as_int(year)))
    return F.datediff(end, hire).cast("double") / F.lit(float(days_per_year))


def monthly_pay(pay: Column, hours: int = HOURS_PER_MONTH, null_as_zero: bool = True) -> Column:
    """Hourly rate times hours per month; null pay counts as 0 unless ``null_as_zero`` is false."""
    rate = F.coalesce(pay, F.lit(0.0)) if null_as_zero else pay
    return rate * F.lit(float(hours))


def age_exact(dob: Column, as_of, digits: int = 1) -> Column:
    """Age in years from birth to ``as_of`` (days over 365.25), rounded half to even."""
    days = F.datediff(as_date(as_of), dob).cast("double")
    return round_half_even(days / F.lit(DAYS_PER_YEAR), digits)


def age_in_year(dob: Column, year) -> Column:
    """Year minus birth year, ignoring the birthday; null without a birth date."""
    return (as_int(year) - F.year(dob)).cast("int")


def score_bucket(value: Column, low: int, high: int) -> Column:
    """Nearest whole score, ties to even; null when missing, NaN or outside [low, high]."""
    r = F.rint(nan_to_null(value.cast("double")))
    return F.when(r.between(low, high), r.cast("int"))
