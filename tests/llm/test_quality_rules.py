"""Scrambled, noisy and repeated texts here are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np

from rosterlens.llm import quality_rules
from tests.llm.odd_texts import TEXTS


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(i, i + 3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_and_base_rule(spark, small_dir):
    stored = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    texts = [*TEXTS, "a b c a b c d a b\nx\nx\n \n \n", "w " * 60, *stored]
    docs = spark.createDataFrame([(i, t, None if i % 7 == 0 else "en", 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, Kept int")
    rows = quality_rules.judge(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        expected = plain_counts(texts[r.doc_id] or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, texts[r.doc_id]
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (r.base_failed and r.kept)


def test_probabilities_of_each_context_sum_to_one():
    text = "hello help yellow low loop pool été 12, (34) & hello help yellow ".encode() * 2 + b"low loop"
    keys = quality_rules.ngrams(quality_rules.read_symbols(text))
    model = quality_rules.KneserNey(*np.unique(keys, return_counts=True))
    every = np.arange(1 << quality_rules.BITS)
    for context in [*np.unique(keys >> quality_rules.BITS)[:10], 12345]:
        assert abs(model.probability((context << quality_rules.BITS) + every).sum() - 1) < 1e-9
    new = quality_rules.ngrams(quality_rules.read_symbols(b"yellow pools"))
    assert np.isclose(model.total_bits(new, model.cost_table()), -np.log2(model.probability(new)).sum(), rtol=1e-6)


def test_ngrams_and_words_against_plain_loops():
    for text in map(lambda t: (t or "").encode(), [*TEXTS, "a1 -- b& c", "& | -"]):
        symbols = [int(quality_rules.TABLE[b]) for b in text]
        padded = [0, 0, 0, *symbols]
        assert quality_rules.ngrams(quality_rules.read_symbols(text)).tolist() == [
            sum(s << 8 * (3 - j) for j, s in enumerate(padded[i : i + 4])) for i in range(len(symbols))]
        words = bytes(32 if s == 0 else b for s, b in zip(symbols, text)).split()
        assert quality_rules.lettered_words(np.array(symbols, np.int64)) == sum(any(b > 127 or chr(b).isalnum() for b in w) for w in words)


def test_all_bytes_but_white_space_stay_apart():
    every = bytes(range(256))
    symbols = quality_rules.read_symbols(every)
    spaces = [i for i, b in enumerate(every) if bytes([b]).isspace()]
    assert set(symbols[spaces]) == {quality_rules.SPACE} and len(set(symbols)) == 257 - len(spaces)


def test_costs_are_found_by_ngram():
    pick = np.random.default_rng(2)
    grams = np.unique(pick.integers(0, 1 << 32, 5000))
    table = quality_rules.CostTable(grams[::2], np.arange(len(grams[::2])))
    assert table[grams[::2]].tolist() == list(range(len(grams[::2]))) and np.isnan(table[grams[1::2]]).all()


def test_noise_is_rejected_and_prose_kept(spark):
    pick = random.Random(3)
    syllables = {"en": "the an er ing ou st re ha ti on".split(), "de": "sch ung ein ver ge lich keit be der und".split()}
    prose = lambda lang: " ".join("".join(pick.choices(syllables[lang], k=pick.randint(1, 3))) for _ in range(pick.randint(80, 400)))
    rows = [(i, lang, prose(lang)) for i, lang in enumerate(["en", "de"] * 200)]
    rows += [(1000 + i, "en", re.sub(r"(\w)( |$)", r"\1@#~ ", prose("en"))) for i in range(10)]
    got = {r.doc_id: r.kept for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, lang string, text string")).collect()}
    assert not any(got[i] for i in range(1000, 1010))
    assert sum(got[i] for i in range(400)) >= 396


def test_scrambled_words_are_rejected(spark):
    pick = random.Random(6)
    phrases = [" ".join("".join(pick.choices("abdeiklmnorstu", k=pick.randint(3, 8))) for _ in range(8)) for _ in range(150)]
    texts = [" ".join(pick.sample(phrases, 25)) for _ in range(200)]
    texts += [" ".join(pick.sample(t.split(), 200)) for t in texts[:10]]
    docs = spark.createDataFrame([(i, "en", t) for i, t in enumerate(texts)], "doc_id long, lang string, text string")
    got = {r.doc_id: r.kept for r in quality_rules.judge(docs).collect()}
    assert sum(got[i] for i in range(200)) >= 198 and not any(got[i] for i in range(200, 210))


def test_many_copies_of_an_odd_text_do_not_set_the_band(spark):
    pick = random.Random(7)
    words = ["".join(pick.choices("abdeiklmnorstu", k=pick.randint(3, 8))) for _ in range(400)]
    texts = [" ".join(pick.choices(words, k=200)) for _ in range(100)]
    odd = " ".join("".join(pick.choices("#@~QXZ0%", k=20)) for _ in range(200))
    docs = spark.createDataFrame([(i, "en", t) for i, t in enumerate(texts + [odd] * 300)], "doc_id long, lang string, text string")
    got = {r.doc_id: r.kept for r in quality_rules.judge(docs).collect()}
    assert sum(got[i] for i in range(100)) >= 98 and not any(got[i] for i in range(100, 400))


def test_empty_table(spark):
    assert quality_rules.judge(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
