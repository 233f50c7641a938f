"""Scrambled texts here are made up for the tests."""

import random

import numpy as np

from rosterlens.llm import masked_scores
from tests.llm.odd_texts import TEXTS


def test_gradient_equals_small_differences():
    around, symbols, text = masked_scores.windows(["ab c", "é", "decade", "zz"])
    assert text.tolist() == [0] * 6 + [1] * 4 + [2] * 12 + [3] * 4 and symbols[-2:].tolist() == [ord("z") >> 4, ord("z") & 15]
    share = np.full(len(symbols), 1 / len(symbols))
    weights = masked_scores.first_weights().astype(np.float64)

    def loss(w):
        return -(masked_scores.forward(masked_scores.unpack(w), around)[1][np.arange(len(symbols)), symbols] * share).sum()

    found = masked_scores.gradient(masked_scores.unpack(weights), around, symbols, share)
    for i in np.argsort(-np.abs(found))[:40:4]:
        moved = np.zeros_like(weights)
        moved[i] = 1e-5
        assert abs((loss(weights + moved) - loss(weights - moved)) / 2e-5 - found[i]) < 1e-5


def test_sums_of_bytes_and_scores_equal_plain_loops():
    texts = ["ab c" * 30, "é", "", "decade zz", "山上"]
    around, symbols, text = masked_scores.windows(texts)
    back = np.random.default_rng(2).standard_normal((len(around.place), masked_scores.HIDDEN))
    values, sums = masked_scores.byte_sums(around, back)
    plain = np.zeros((len(masked_scores.OFFSETS), 256, masked_scores.HIDDEN))
    for i, d in enumerate(masked_scores.OFFSETS):
        np.add.at(plain[i], around.line[around.place + d], back)
    assert np.allclose(plain[:, values], sums) and np.isclose(plain.sum(), sums.sum())
    for size in (1, 60):  # the larger weights give hidden values of 1 and scores whose exponentials overflow
        weights = masked_scores.first_weights() * size
        chances = masked_scores.forward(masked_scores.unpack(weights.astype(float)), around)[1]
        expected = np.bincount(text, chances[np.arange(len(symbols)), symbols], len(texts))
        assert np.allclose(masked_scores.text_scores(texts, weights), expected, rtol=1e-3)


def test_held_out_texts_are_likelier_than_by_letter_frequency(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    network = masked_scores.fit_network(docs.where("doc_id % 5 != 0"))
    texts = [r.text for r in docs.where("doc_id % 5 = 0").select("text").collect()]
    letters = np.unique(list("".join("".join(texts).split())), return_counts=True)[1]
    by_frequency = (letters * np.log(letters / letters.sum())).sum()
    assert sum(masked_scores.text_scores(texts, network)) > 0.8 * by_frequency


def test_order_of_words_and_rare_scripts_count(spark):
    pick = random.Random(8)
    phrases = ["red house on a hill", "we went home by bus", "cold water in May"]
    rare = "山上有一座红色的房子"
    texts = [" ".join(pick.choices(phrases, k=60)) for _ in range(150)] + [rare * 20] * 10
    network = masked_scores.fit_network(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1))
    scrambled = " ".join(pick.sample(texts[0].split(), len(texts[0].split())))
    mixed = "".join(pick.sample(rare * 20, len(rare) * 20))
    scores = masked_scores.text_scores([texts[0], scrambled, rare * 20, mixed], network)
    assert scores[0] > 0.9 * scores[1] and scores[2] > scores[3]


def test_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, N_Symbols int")
    for r in masked_scores.score_documents(docs).collect():
        n = sum(map(len, (TEXTS[r.doc_id] or "").split()))
        assert r.n_symbols == n and (r.log_likelihood < 0 if n else r.mean_log_likelihood is None)
    assert masked_scores.score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
