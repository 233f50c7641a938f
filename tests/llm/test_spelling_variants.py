import itertools
import random
import re
from collections import Counter

import pytest

from rosterlens.llm import spelling_variants
from tests.llm.odd_texts import TEXTS

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def near(a, b):
    """Whether one insertion, deletion or replacement turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts, min_chars=5, min_count=3, ratio=2):
    words = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in words.items() if len(w) >= min_chars and n >= min_count}
    partners = {w: [v for v in words if near(w, v)] for w in words}
    form = {}
    for w, vs in partners.items():
        best = min(vs, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= ratio * words[w] else None
    rows = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, words[w], len(partners[w]), words[form[w]] if form[w] else None))
    return rows


def result(spark, texts, **options):
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3)
    rows = [tuple(r) for r in spelling_variants.group_variants(docs, **options).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_against_all_pairs(spark):
    rng = random.Random(5)
    letters = "abÀé"
    pool = ["".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(700)]
    texts = [" ".join(rng.choices(pool, weights=[1 / (i + 1) for i in range(len(pool))], k=60)) for _ in range(300)]
    wanted = expected(texts, 3, 2)
    assert sum(r[1] is not None for r in wanted) > 50 and any(r[1] != r[2] and r[1] for r in wanted)
    assert result(spark, texts, min_chars=3, min_count=2) == wanted


def test_odd_texts_ties_and_long_words(spark):
    texts = [*TEXTS * 3, "x" * 2999 + " " + "x" * 2998 + "y", "aaaaa " * 8 + "aaaaaa " * 4 + "baaaa baaab " * 8, "HELLOÀ helloÀ Helloà " * 3]
    assert result(spark, texts) == expected(texts)


def test_every_word_in_a_task_of_its_own(spark):
    texts = [" ".join(["".join(w) for w in itertools.product("ab", repeat=5)] * 3)]
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        assert result(spark, texts) == expected(texts)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_no_words(spark):
    assert result(spark, []) == set()
    assert result(spark, [None, "", "1 2 3", "only once"]) == set()


def test_forms_must_be_more_frequent(spark):
    with pytest.raises(ValueError):
        spelling_variants.group_variants(spark.createDataFrame([("a",)], "text string"), ratio=1)
