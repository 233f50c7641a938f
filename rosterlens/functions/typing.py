"""Typing text values into the record layout without failing on dirty input.

The builders return Spark SQL expression text: a loader types 36 fields at
once, and one ``selectExpr``/``expr`` call per field is far cheaper to plan
than composing each field from dozens of Column calls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlens.functions.dates import DEFAULT_DATE_FORMATS, parse_date_sql
from rosterlens.functions.recode import sql_literal

# Shapes of text that a cast to an integer or a fractional type can accept.  Casting is
# only attempted on text of that shape: a failed cast costs an exception inside the JVM
# (about 30 times a successful one), and text of another shape could never cast anyway.
INTEGER_SHAPE = r"^\s*[+-]?[0-9]+\s*$"
NUMBER_SHAPE = r"(?i)^\s*[+-]?(inf|infinity|([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?)\s*$"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def cast_number_sql(text: str, dtype: T.DataType) -> str:
    """SQL casting ``text`` to a numeric type, null unless it has a number's shape."""
    shape = INTEGER_SHAPE if isinstance(dtype, _INTEGRAL) else NUMBER_SHAPE
    return f"CASE WHEN ({text}) RLIKE {sql_literal(shape)} THEN try_cast(({text}) AS {dtype.simpleString()}) END"


def typed_sql(text: str, dtype: T.DataType, date_formats=DEFAULT_DATE_FORMATS) -> str:
    """SQL typing ``text`` as ``dtype``: numbers and dates that do not parse are null; strings verbatim."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.DateType):
        return parse_date_sql(text, date_formats)
    if isinstance(dtype, T.NumericType):
        return cast_number_sql(text, dtype)
    return f"try_cast(({text}) AS {dtype.simpleString()})"


def whole_number_sql(text: str, dtype: T.DataType) -> str:
    """SQL for a decimal number's whole part as an integer type: ``3`` and ``3.7`` give 3, ``-2.5`` gives -2."""
    via_double = f"try_cast({cast_number_sql(text, T.DoubleType())} AS {dtype.simpleString()})"
    return f"coalesce({cast_number_sql(text, dtype)}, {via_double})"


def empty_to_null(text: Column) -> Column:
    return F.when(text != F.lit(""), text)
