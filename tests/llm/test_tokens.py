"""Encoding, decoding and counting against the tokenizer libraries themselves."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rosterlens.llm import sentencepiece_codec, token_counts
from tests.llm.odd_texts import TEXTS

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    stored = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    return TEXTS + stored


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, -1, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, N_Tokens int, note string").repartition(3)


def test_ids_and_decoded_text_equal_the_library(docs, texts):
    model = SentencePieceProcessor(model_file=PIECES)
    encoded = sentencepiece_codec.encode_documents(docs, PIECES)
    rows = sentencepiece_codec.decode_documents(encoded, PIECES).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = model.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == ids, texts[r.doc_id]
        assert r.n_tokens == len(ids) and r.note == "kept"
        assert r.decoded == model.decode(ids), texts[r.doc_id]


def test_any_ids_decode_as_in_the_library():
    model, random_ids = SentencePieceProcessor(model_file=PIECES), random.Random(5)
    for _ in range(300):
        top = random_ids.choice([300, 32000])
        ids = [random_ids.randrange(top) for _ in range(random_ids.randrange(12))]
        assert sentencepiece_codec.decode_ids(np.array(ids, "<u4").tobytes(), PIECES) == model.decode(ids), ids


def test_counts_equal_the_library(docs, texts):
    library = Tokenizer.from_file(BYTES)
    for r in token_counts.with_prefix_counts(docs, BYTES).collect():
        assert r.n_tokens == len(library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids), texts[r.doc_id]


def test_every_prefix_has_its_exact_count():
    library, counter = Tokenizer.from_file(BYTES), token_counts.PrefixCounter(BYTES)
    for text in TEXTS:
        text = (text or "")[:150]
        steps = b"".join(map(counter.steps, token_counts.CHUNK.findall(text)))
        counts = np.cumsum(np.frombuffer(steps, "<i2")).tolist()
        expected = [len(e.ids) for e in library.encode_batch([text[:k] for k in range(1, len(text) + 1)], add_special_tokens=False)]
        assert counts == expected, text


def test_truncation_uses_the_stored_counts(docs, texts):
    library = Tokenizer.from_file(BYTES)
    counted = token_counts.with_prefix_counts(docs.where("doc_id < 40"), BYTES)
    for r in counted.select("doc_id", token_counts.longest_within(F.col("text"), F.col("token_steps"), 7).alias("cut")).collect():
        text = texts[r.doc_id] or ""
        assert text.startswith(r.cut) and len(library.encode(r.cut, add_special_tokens=False).ids) <= 7
        longer = text[: len(r.cut) + 1]
        assert longer == r.cut or len(library.encode(longer, add_special_tokens=False).ids) > 7


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert sentencepiece_codec.encode_documents(empty, PIECES).count() == 0
    assert token_counts.with_prefix_counts(empty, BYTES).count() == 0
