"""Lookup tables and recoding expressions of the cleaning step."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sex codes written out; other values pass through unchanged.
SEX_LABELS: dict[str, str] = {"M": "Male", "F": "Female"}

# Performance labels in rank order; PIP ranks above Needs Improvement.  Other labels become null.
PERFORMANCE_RANKS: dict[str, int] = {
    "Needs Improvement": 1,
    "PIP": 2,
    "Fully Meets": 3,
    "Exceeds": 4,
}

# The 28 US state codes that are written out as names; other codes become null.
STATE_NAMES: dict[str, str] = {
    "AL": "Alabama", "AZ": "Arizona", "CA": "California", "CO": "Colorado",
    "CT": "Connecticut", "FL": "Florida", "GA": "Georgia", "ID": "Idaho",
    "IN": "Indiana", "KY": "Kentucky", "MA": "Massachusetts", "ME": "Maine",
    "MT": "Montana", "NC": "North Carolina", "ND": "North Dakota", "NH": "New Hampshire",
    "NV": "Nevada", "NY": "New York", "OH": "Ohio", "OR": "Oregon",
    "PA": "Pennsylvania", "RI": "Rhode Island", "TN": "Tennessee", "TX": "Texas",
    "UT": "Utah", "VA": "Virginia", "VT": "Vermont", "WA": "Washington",
}

# Text fills of the cleaning step.
FILL_VALUES: dict[str, str] = {"TermReason": "Unknown", "ManagerName": "No Manager"}


def sql_literal(value) -> str:
    """A Python string or number as Spark SQL literal text."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(value)


def literal_map(mapping: Mapping) -> Column:
    """A literal MapType column built from a Python dict, as one SQL expression."""
    pairs = ", ".join(f"{sql_literal(k)}, {sql_literal(v)}" for k, v in mapping.items())
    return F.expr(f"map({pairs})")


def lookup_or_null(col: Column | str, mapping: Mapping) -> Column:
    """Exact-match lookup; values outside the mapping (and null) become null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_element_at(literal_map(mapping), c)


def replace_exact(col: Column | str, mapping: Mapping) -> Column:
    """Exact-match replacement; values outside the mapping pass through."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(lookup_or_null(c, mapping), c)


def reorder_name(col: Column | str, separator: str = ", ") -> Column:
    """``Last, First`` to ``First Last``: split on comma plus space, reverse all parts, join with a space.

    A name without the separator, or null, is unchanged.
    """
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(c, re.escape(separator), -1)
    return F.array_join(F.reverse(parts), " ")
