"""CSV roster exports stored as raw lines: header-driven parsing with a quarantine.

Input rows are ``(file_name, line_no, line)``.  Line 1 of a file is its header
and fixes the field order of the file's data lines.  The header table holds one
row per file; the positions of the 36 record fields are resolved there once,
so each data line only indexes into its split fields.  Data lines meet their
header through an equi-join on ``file_name``: adaptive execution broadcasts the
header side when its measured size is small and otherwise splits a file that
holds a large share of the lines (skew join), so no file ends up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.functions.csvtext import is_blank, split_fields, strip_bom, strip_line_end
from rosterlens.functions.typing import typed_sql
from rosterlens.schema import HEADER_ALIASES, RECORD_FIELDS
from rosterlens.sources import sinks

KEY = ["file_name", "line_no"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def _pos(name: str) -> str:
    return f"_pos_{name}"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no).

    Stored rows equal in (file_name, line_no) are copies of one line, so a
    plain ``distinct`` removes them: it groups on all three columns with a
    hash aggregate, collapsing copies map-side before the shuffle.
    """
    return lines.select("file_name", "line_no", "line").distinct()


def header_positions(lines: DataFrame) -> DataFrame:
    """Per file: the header's field count and the 1-based position of each record field (null if absent)."""
    header = lines.where(F.col("line_no") == 1).select(
        "file_name", split_fields(strip_bom(strip_line_end(F.col("line")))).alias("_names"))
    aliases = list(HEADER_ALIASES.items())

    def canonical(x: Column) -> Column:
        out = x
        for raw, name in aliases:
            out = F.when(x == F.lit(raw), F.lit(name)).otherwise(out)
        return out

    names = F.transform(F.col("_names"), canonical)
    positions = [F.array_position(names, F.lit(name)) for name, _ in RECORD_FIELDS]
    return header.select(
        "file_name",
        F.size("_names").alias("_n_fields"),
        *[F.when(p > 0, p).cast("int").alias(_pos(name)) for p, (name, _) in zip(positions, RECORD_FIELDS)],
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines after the header, with the carriage return dropped and split into unquoted fields.

    Splitting and unquoting happen once per line, before the join with the
    headers; each record field is then a small expression over one array
    element, which keeps the generated code of the parsing stage compact
    enough to compile (36 fields unquoted in place overflowed it).
    """
    text = strip_line_end(F.col("line"))
    return lines.where((F.col("line_no") > 1) & ~is_blank(text)).select(
        "file_name", "line_no", "line", split_fields(text).alias("_fields"))


def _field_text_sql(name: str) -> str:
    """SQL for the text of record field ``name`` in a split line; empty text is null."""
    return f"nullif(try_element_at(_fields, {_pos(name)}), '')"


def typed_fields() -> list[str]:
    """SQL for the record fields of a split line next to its file's header."""
    return [f"{typed_sql(_field_text_sql(name), dtype)} AS `{name}`" for name, dtype in RECORD_FIELDS]


def judged_lines(data: DataFrame, headers: DataFrame, how: str = "left") -> DataFrame:
    """Data lines next to their file's header, with the ``reason`` to quarantine them; null for a good line.

    A good line has exactly as many fields as its header.
    """
    found = F.size("_fields")
    wrong = F.when(found != F.col("_n_fields"), F.format_string("expected %d fields, found %d", F.col("_n_fields"), found))
    return data.join(headers, "file_name", how).withColumn("reason", F.when(F.col("_n_fields").isNull(), F.lit("no header")).otherwise(wrong))


def parse_with_headers(data: DataFrame, headers: DataFrame, how: str = "inner") -> tuple[DataFrame, DataFrame]:
    """Typed records and quarantined lines; lines without a header are left out, or quarantined if ``how`` is ``left``."""
    judged = judged_lines(data, headers, how)
    records = judged.where("reason is null").selectExpr(*KEY, *typed_fields())
    return records, judged.where("reason is not null").select(*QUARANTINE_COLUMNS)


def load_sheet_exports(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse raw CSV lines into 36-field records and a quarantine of malformed lines.

    Lines of files without a header line are quarantined as ``no header``.
    """
    lines = distinct_lines(lines)
    return parse_with_headers(data_lines(lines), header_positions(lines), "left")


def run_sheet_exports(spark: SparkSession, lines: DataFrame, output_dir: str) -> DataFrame:
    """Load the exports and write records and quarantine; returns the written records.

    Both are parts of one run, written in one pass over the lines, and readers see them together once the whole run
    has committed.  A stopped run changes nothing, and a rerun never duplicates rows.
    """
    lines = distinct_lines(lines)
    judged = judged_lines(data_lines(lines), header_positions(lines))
    rows = judged.selectExpr(*KEY, "if(reason is null, null, line) AS line", "reason", *typed_fields(),
                             "if(reason is null, 'records', 'quarantine') AS part")
    sinks.write_run(rows, f"{output_dir}/sheet_exports", partition_by="part")
    return written_exports(spark, output_dir)[0]


def written_exports(spark: SparkSession, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """The records and the quarantined lines of the newest run."""
    fields = [(n, t) for n, t in (("file_name", "string"), ("line_no", "bigint"), ("line", "string"), ("reason", "string"))]
    fields += [(f"`{n}`", t.simpleString()) for n, t in RECORD_FIELDS] + [("part", "string")]
    rows = sinks.read_latest(spark, f"{output_dir}/sheet_exports", schema=", ".join(f"{n} {t}" for n, t in fields))
    records = rows.where("part = 'records'").select(*KEY, *[n for n, _ in RECORD_FIELDS])
    return records, rows.where("part = 'quarantine'").select(*QUARANTINE_COLUMNS)
