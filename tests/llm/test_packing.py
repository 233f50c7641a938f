import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from rosterlens.llm import packing
from tests.llm.odd_texts import TEXTS

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_the_curve_visits_neighbours_one_after_another():
    for dims, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
        keys = packing.hilbert_keys(cells, bits)
        assert sorted(keys.tolist()) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_every_token_is_packed_once(spark, small_dir):
    stored = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    texts = TEXTS + stored
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    pieces = packing.pack_documents(docs, WORDS).collect()
    sums = packing.pack_documents(docs, WORDS, checksums=True).collect()
    assert sorted((r.doc_id, r.start, r.ids_crc32) for r in sums) == sorted((p.doc_id, p.start, zlib.crc32(p.ids)) for p in pieces)
    library = Tokenizer.from_file(WORDS)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        own = sorted(by_doc[i], key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1], text
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert {p.doc_tokens for p in own} == {len(ids)}
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        total = sum(p.length for p in own)
        assert total <= 2048 and total & (total - 1) == 0


def test_equal_texts_lie_together():
    keys = packing.curve_keys(["a b c d", "x y z", "a b c d", ""])
    assert keys[0] == keys[2] != keys[1]


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), WORDS).count() == 0


def test_every_way_of_encoding_a_word_gives_the_same_ids():
    letters = [chr(c) for c in [*range(97, 123), *range(0xDF, 0x100)]]
    words = letters + [a + b + c for a in letters for b in letters[::5] for c in "aeé"] + ["x÷y", "É", "e\u0301", "can't", "a1b"]
    table = packing.token_table(WORDS)
    data = [w.encode() for w in words]
    table.learn(data)
    library = Tokenizer.from_file(WORDS).encode_batch(words, add_special_tokens=False)
    assert [np.frombuffer(table[w], "<u4").tolist() for w in data] == [e.ids for e in library]


def test_a_word_and_the_same_with_marks_share_one_table():
    library = Tokenizer.from_file(WORDS)
    table = packing.token_table(WORDS)
    table.learn([b"harbour", b"ferry"])
    table.last = dict(table)  # as if the table had started afresh
    table.clear()
    words = ["harbour,", "ferry", "pier!?", "...", "ferry."]
    table.learn([w.encode() for w in words])
    assert [np.frombuffer(table[w.encode()], "<u4").tolist() for w in words] == [e.ids for e in library.encode_batch(words, add_special_tokens=False)]
    assert set(table) == {w.encode() for w in words}
