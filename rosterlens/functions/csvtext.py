"""CSV text handling as column expressions: splitting a line into fields and unquoting them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field and the comma that ends it: a quoted field (doubled quotes inside) or any run of
# non-commas.  Written with possessive loops so that long fields neither backtrack nor recurse;
# matching a line with one comma appended finds each field exactly once, in linear time.
FIELD_PATTERN = '("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
BYTE_ORDER_MARK = "\ufeff"


def strip_line_end(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def strip_bom(line: Column) -> Column:
    """Drop one leading byte-order mark."""
    return F.regexp_replace(line, "^" + BYTE_ORDER_MARK, "")


def unquote(field: Column) -> Column:
    """Remove enclosing double quotes and undouble inner quotes; unquoted text is kept verbatim."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def raw_fields(line: Column) -> Column:
    """CSV fields of a line as written (still quoted); an empty field is an empty string."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN), 1)


def split_fields(line: Column) -> Column:
    """CSV fields of a line, unquoted."""
    return F.transform(raw_fields(line), unquote)


def is_blank(line: Column) -> Column:
    return F.trim(line) == F.lit("")
