"""Date parsing, calendar periods and their labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlens.functions.recode import sql_literal

# Accepted text date formats, tried in order: ISO first, then US month/day/year.
DEFAULT_DATE_FORMATS: tuple[str, ...] = ("yyyy-MM-dd", "M/d/yyyy")

GRAINS = {"M": "month", "Q": "quarter", "Y": "year"}
_LABEL_FORMATS = {"M": "MMM yyyy", "Q": "QQQ yyyy", "Y": "yyyy"}
_STEPS = {"M": "1 month", "Q": "3 months", "Y": "1 year"}


def check_grain(grain: str) -> str:
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {sorted(GRAINS)}, got {grain!r}")
    return grain


# Shapes of text each known format can possibly accept.  A format is only tried on
# text of its shape: a failed parse costs an exception inside the JVM, and text of
# another shape could never parse anyway, so the result is unchanged.
_FORMAT_SHAPES = {
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$",
    "M/d/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
}


def parse_date(col: Column | str, formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> Column:
    """Text to date, trying each format in turn; text no format accepts becomes null."""
    c = F.col(col) if isinstance(col, str) else col
    attempts = []
    for fmt in formats:
        attempt = F.try_to_date(c, fmt)
        shape = _FORMAT_SHAPES.get(fmt)
        attempts.append(F.when(c.rlike(shape), attempt) if shape else attempt)
    return F.coalesce(*attempts)


def parse_date_sql(text: str, formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> str:
    """``parse_date`` as Spark SQL text over the SQL expression ``text``."""
    attempts = []
    for fmt in formats:
        attempt = f"try_to_date(({text}), {sql_literal(fmt)})"
        shape = _FORMAT_SHAPES.get(fmt)
        attempts.append(f"CASE WHEN ({text}) RLIKE {sql_literal(shape)} THEN {attempt} END" if shape else attempt)
    return attempts[0] if len(attempts) == 1 else f"coalesce({', '.join(attempts)})"


def period_start(col: Column | str, grain: str) -> Column:
    """First day of the calendar month, quarter or year holding the date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, GRAINS[check_grain(grain)])


def period_label(col: Column | str, grain: str) -> Column:
    """Display label of a period: ``May 2014``, ``Q2 2014`` or ``2014``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, _LABEL_FORMATS[check_grain(grain)])


def period_sequence(first: Column, last: Column, grain: str) -> Column:
    """Array of period starts from ``first`` to ``last`` inclusive; empty when either is null."""
    step = F.expr(f"INTERVAL {_STEPS[check_grain(grain)]}")
    return F.when(first.isNotNull() & last.isNotNull() & (first <= last),
                  F.sequence(first, last, step)).otherwise(F.array().cast("array<date>"))


def year_end(year: Column) -> Column:
    """31 December of an integer year."""
    return F.make_date(year, F.lit(12), F.lit(31))


def epoch_days(col: Column | str) -> Column:
    """Days since 1970-01-01, so that sums of dates stay exact integers."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_date(c).cast("long")
