import hashlib
import re

import duckdb

from rosterlens.llm import exact_dedup
from tests.conftest import assert_same_rows
from tests.llm.odd_texts import TEXTS


def test_copies_against_a_plain_grouping(spark):
    texts = [*TEXTS, "The  cat\nsat on the mat.", "", "\t", *["same text"] * 50]
    rows = [(100 - i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "same text", "x", 1), (None, "alone", None, 1), (60, "same text", "y", 2)]
    rows += rows[-1:]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Kept string, n int").repartition(5)
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    got = exact_dedup.mark_copies(docs).collect()
    assert len(got) == len(rows)
    by_sha = {hashlib.sha256(k.encode()).hexdigest(): v for k, v in groups.items()}
    for r in got:
        ids = by_sha[r.text_sha256]
        least = min((i for i in ids if i is not None), default=None)
        assert (r.keep_id, r.group_size) == (least, len(ids))
        assert not r.kept or r.doc_id == least
    assert sum(r.kept for r in got) == len(groups)


def test_stored_documents_against_sql(spark, small_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{small_dir}/documents.parquet')")
    assert_same_rows(exact_dedup.exact_copies(spark, small_dir).toPandas(), con.execute(exact_dedup.EXACT_COPIES_SQL).df())


def test_empty_table(spark):
    assert exact_dedup.mark_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
