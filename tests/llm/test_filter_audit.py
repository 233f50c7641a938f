import random
import re
from collections import Counter
from itertools import permutations

import numpy as np

from rosterlens.llm import filter_audit
from tests.llm.odd_texts import TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, lang string, text string, n_words int, part int"


def failures(text):
    words = WORD.findall(text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
    }


def expected(docs, labels):
    """Every order applied filter by filter."""
    failed, seen = {}, set()
    for i, (_, _, text, *_) in sorted(enumerate(docs), key=lambda d: (d[1][0] is None, d[1][0] or 0)):
        failed[i] = failures(text or "") | {"E": (text or "") in seen}
        seen.add(text or "")
    parts = sorted({lang or "" for _, lang, *_ in docs})
    rows, shares = {}, Counter()
    for part in parts:
        own = [i for i, d in enumerate(docs) if (d[1] or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                fails = [i for i in own if failed[i][letter]]
                removed = [i for i in left if failed[i][letter]]
                left = [i for i in left if not failed[i][letter]]
                alone = sum(sum(failed[i].values()) == 1 for i in fails)
                lost = [sum(labels.get(docs[i][0], (0, 0))[k] == 1 for i in removed) for k in (0, 1)]
                rows[part, "".join(order), step] = (len(left), len(removed), len(fails) - len(removed), alone, *lost)
                shares[part, letter] += len(removed)
    return {(*key, *row, shares[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_against_filters_applied_one_by_one(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    texts = [*TEXTS, *[" ".join(rng.choices(words[: rng.choice([60, 400])], k=rng.choice([100, 250, 300]))) for _ in range(60)]]
    texts += [t.title() for t in texts[30:50]] + [f"{t} # " for t in texts[40:70]]
    texts += rng.choices(texts, k=80) + [texts[40]] * 70
    docs = [(i, rng.choice(["de", "en", None, ""]), text, 1, 1) for i, text in enumerate(texts)] + [(None, "en", texts[40], 1, 1), (None, None, None, 1, 1)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(texts), 2)}
    table = spark.createDataFrame([(i, *marks, "x") for i, marks in labels.items()], "doc_id long, quality int, toxic int, text string")
    got = [tuple(r) for r in filter_audit.audit(spark.createDataFrame(docs, SCHEMA).repartition(7), table).collect()]
    wanted = expected(docs, labels)
    assert len(got) == len(wanted) == 3 * 120 * 5 and set(got) == wanted


def test_measures_of_odd_and_long_texts():
    texts = [t or "" for t in TEXTS] + ["", "é" * 5, "word " * 100_000 + "End", ""]
    encoded = [t.encode() for t in texts]
    bounds = np.concatenate([[0], np.cumsum(list(map(len, encoded)))])
    got = list(zip(*filter_audit.measure_texts(np.frombuffer(b"".join(encoded), np.uint8), bounds)))
    for text, row in zip(texts, got, strict=True):
        words = WORD.findall(text)
        assert row == (len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text)))


def test_pieces_cover_all_texts():
    bounds = np.array([0, 3, 3, 50, 51, 52, 52])
    assert list(filter_audit.pieces(bounds, 10)) == [(0, 2), (2, 3), (3, 6)]
    assert list(filter_audit.pieces(np.array([0]))) == []


def test_empty_table(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(spark.createDataFrame([], SCHEMA), labels).count() == 0
