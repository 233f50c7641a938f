"""Half-to-even rounding, as NumPy and pandas round."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, digits: int = 0) -> Column:
    """Round to ``digits`` decimals with ties to even, like ``numpy.round``.

    ``F.round`` rounds ties away from zero and ``F.bround`` works in decimal,
    so ``bround(1.015, 2)`` is 1.02 where NumPy gives 1.01.  Scaling by a power
    of ten and taking ``rint`` reproduces NumPy's binary-float result.
    """
    c = F.col(col) if isinstance(col, str) else col
    if digits == 0:
        return F.rint(c)
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def safe_ratio(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """``scale * numerator / denominator`` as a double, or 0 when the denominator is 0 or null."""
    ratio = F.try_divide(numerator.cast("double") * F.lit(scale), denominator.cast("double"))
    return F.coalesce(ratio, F.lit(0.0))


def percent_of(part: Column, whole: Column) -> Column:
    """``part`` in percent of ``whole``, half-even to 2 decimals; 0 when ``whole`` is 0 or null."""
    return F.coalesce(round_half_even(F.try_divide(part * F.lit(100.0), whole.cast("double")), 2), F.lit(0.0))


def nan_to_null(col: Column | str) -> Column:
    """Turn NaN into null so that means and counts skip it as pandas does."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)
