"""Against a comparison of all pairs, on texts invented for the tests."""

import random
import re

import numpy as np
import pytest

from rosterlens.llm import similar_sets
from tests.llm.odd_texts import TEXTS


def plain_groups(texts, n, percent):
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    group = list(range(len(texts)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((top(i), top(j)))
                group[b] = a
    return {i: (len(s), top(i)) for i, s in enumerate(sets)}


def invented(seed):
    pick = random.Random(seed)
    texts = list(TEXTS)
    passage = [f"p{i}" for i in range(60)]
    for size in [4, 5, 8, 12, 20, 30, 60, 150, 400] * 4:
        words = [f"w{pick.randrange(3000)}" for _ in range(size)]
        if pick.random() < 0.4:
            words += passage
        for edits in (0, 0, 1, 1, 2, 3, size // 60, size // 30, size // 25):
            copy = list(words)
            for _ in range(edits):
                copy[pick.randrange(len(copy))] = f"e{pick.randrange(10**6)}"
            texts.append(" ".join(copy[pick.randrange(2) :]))
    pick.shuffle(texts)
    return texts


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, n, percent):
    texts = invented(n)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, node int").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.group_similar(docs, n, percent).collect()}
    assert got == plain_groups(texts, n, percent)


def test_a_common_passage_links_only_similar_texts(spark):
    pick = random.Random(9)
    passage = " ".join(f"p{i}" for i in range(70))
    texts = [passage + "".join(f" o{pick.randrange(10**6)}" for _ in range(pick.choice([3, 6, 9, 14]))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.group_similar(docs, 4, 85).collect()}
    assert got == plain_groups(texts, 4, 85)


def test_one_similar_pair_among_many_texts_with_the_same_passage(spark):
    pick = random.Random(5)
    texts = []
    for k in range(8):
        passage = " ".join(f"p{k}x{i}" for i in range(84))
        texts += [passage + "".join(f" o{pick.randrange(10**9)}" for _ in range(5 if i < 2 else 17)) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in similar_sets.group_similar(docs, 4, 85).collect()}
    assert got == {i: i - 1 if i % 60 == 1 else i for i in range(len(texts))}


def test_a_large_group_of_near_copies_around_the_threshold(spark):
    pick = random.Random(4)
    base = [f"b{i}" for i in range(150)]
    texts = []
    for i in range(300):
        copy = list(base)
        for _ in range(pick.choice([1, 2, 2, 3, 3, 4])):
            copy[pick.randrange(150)] = f"e{pick.randrange(40 if i % 3 else 10**6)}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.group_similar(docs, 4, 85).collect()}
    assert got == plain_groups(texts, 4, 85)
    assert len({component for _, component in got.values()}) > 5


def test_similar_sets_share_a_key():
    random_sets = np.random.default_rng(1)
    for percent in (80, 85):
        for _ in range(1500):
            size = int(random_sets.integers(1, 400))
            whole = np.unique(random_sets.integers(0, 2**64, size, dtype=np.uint64))
            most = len(whole) * (100 - percent) // 100
            cut = int(random_sets.integers(0, most + 1))
            part = np.delete(whole, random_sets.choice(len(whole), cut, replace=False))
            assert np.intersect1d(similar_sets.index_keys(whole, percent), similar_sets.index_keys(part, percent)).size


def test_empty_table(spark):
    assert similar_sets.group_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0
