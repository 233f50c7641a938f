"""Training sequences packed along a space-filling curve, so that a sequence holds similar documents.

Each document's runs of four bytes are hashed to a vector, which is projected to four dimensions; the position of that
point on a Hilbert curve is the sort key. Spark range-sorts the texts by it, and each task tokenizes
its stretch of the curve and fills sequences from end to end, cutting documents where one is full.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rosterlens.llm.batches import ChunkTable, add_text_columns, text_parts
from rosterlens.llm.token_counts import byte_letters

FEATURES, DIMENSIONS, BITS = 512, 4, 15
PIECES = "doc_id {}, start long, length long, doc_tokens long, sequence_id long, offset long"


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of integer points, one a row, with coordinates of so many bits.

    Works from the coarsest bit down: each bit tells the orthant, which mirrors or swaps the
    finer bits; the Gray code of what results is the position.
    """
    axes = points.T.astype(np.int64)
    for b in range(bits - 1, 0, -1):
        finer = (1 << b) - 1
        for axis in axes:
            upper = (axis >> b & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axis) & finer)
            axes[0] ^= np.where(upper, finer, swap)
            if axis is not axes[0]:
                axis ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flip = np.zeros_like(axes[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] >> b & 1, (1 << b) - 1, 0)
    axes ^= flip
    key = np.zeros_like(flip)
    for b in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | (axis >> b & 1)
    return key


@lru_cache(maxsize=1)
def projection() -> np.ndarray:
    return np.random.default_rng(0).standard_normal((FEATURES, DIMENSIONS))


def curve_keys(texts: list[str]) -> list[int]:
    """Hilbert keys of texts: the same for equal texts, close for similar ones."""
    vectors = np.zeros((len(texts), FEATURES))
    for row, text in zip(vectors, texts):
        data = text.encode("utf-8", "replace") + bytes(4)
        runs = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))  # every run of four bytes, as one number
        row += np.bincount(runs * np.uint32(2654435761) >> 23, minlength=FEATURES)
    vectors = np.sqrt(vectors)  # else a few frequent runs would decide
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    cells = (vectors @ projection() + 4) / 8 * (1 << BITS)
    return hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1).astype(np.int64), BITS).tolist()


#: Marks that the tokenizer splits from a letter or digit before them.
CLOSING_MARKS = b".,;:!?#*$%&|"
#: Words of small Latin letters, in UTF-8: most tokenizers neither change nor split them before merging.
SMALL_LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")


@lru_cache(maxsize=2)
def token_table(path: str) -> ChunkTable:
    """Ids of words between ASCII white space, packed as little-endian unsigned 32-bit integers.

    A word that ends in marks is put together from its two parts, which are mostly words of the table too.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; threads for single words cost more than they save
    tokenizer = Tokenizer.from_file(path)

    model, letters = tokenizer.model, byte_letters()

    def merged(word):
        """Ids of a word that is merged as it is: a third of the time of the tokenizer's own way, which checks it first."""
        return [t.id for t in model.tokenize(word.decode("latin-1").translate(letters))]

    def encoded(words):
        return [e.ids for e in tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in words], add_special_tokens=False)]

    samples = ["a", "word", "straße", "été", "señor", "øre", "ÿ"]
    keeps_words = encoded([w.encode() for w in samples]) == [merged(w.encode()) for w in samples]

    def encode(parts):
        simple = [keeps_words and SMALL_LETTERS.fullmatch(p) for p in parts]
        others = iter(encoded([p for p, s in zip(parts, simple) if not s]))
        for part, s in zip(parts, simple):
            ids = merged(part) if s else next(others)
            yield struct.pack(f"<{len(ids)}I", *ids)

    def join(words):
        stems = [w.rstrip(CLOSING_MARKS) for w in words]
        split = [(s, w[len(s) :]) if s[-1:].isalnum() else (w, b"") for s, w in zip(stems, words)]
        found = {p: table.get(p) or table.last.get(p) for p in chain.from_iterable(split)}
        new = [p for p, ids in found.items() if ids is None]
        found.update(zip(new, encode(new)))
        return (found[a] + found[b] for a, b in split)

    table = ChunkTable(join, max_chunks=500_000)
    return table


def words_of(text: str) -> list[bytes]:
    """Words between ASCII white space; in lower case unless a special token may be among them."""
    data = text.encode("utf-8", "replace")
    return (data if b"<|" in data else data.lower()).split()


def fill_sequences(documents, length: int):
    """Lists of pieces (id, start, ids, size of the document), one list a sequence.

    All sequences are full but the last ones: what remains is cut into lengths that are powers
    of two, which need no padding.
    """
    pieces, room = [], length
    for doc_id, ids in documents:
        at = 0
        while at < len(ids):
            part = ids[at : at + room]
            pieces.append((doc_id, at, part, len(ids)))
            at, room = at + len(part), room - len(part)
            if not room:
                yield pieces
                pieces, room = [], length
    rest = length - room
    while rest:
        size = room = 1 << rest.bit_length() - 1
        part = []
        while room:
            doc_id, at, ids, total = pieces.pop(0)
            if len(ids) > room:
                pieces.insert(0, (doc_id, at + room, ids[room:], total))
            part.append((doc_id, at, ids[:room], total))
            room -= len(part[-1][2])
        yield part
        rest -= size


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    checksums: bool = False,
) -> DataFrame:
    """Pieces of documents in sequences of at most length tokens, similar documents together.

    The tokenizer must split texts at white space and ignore case. end_id follows each document's tokens, so
    a null or empty text gives one token. Returns doc_id, start (tokens of the document
    before the piece), length, doc_tokens, sequence_id, offset (in the sequence) and ids, packed as little-endian unsigned 32-bit integers; with checksums,
    ids_crc32 in place of ids, so that no ids leave the task. Each token is in exactly one piece. Other columns of docs are not returned; repeated rows are packed each.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    keyed = add_text_columns(rows, "text", {"curve_key": "bigint"}, lambda: lambda texts: [curve_keys(texts)])
    ordered = keyed.repartitionByRange("curve_key", "doc_id").sortWithinPartitions("curve_key", "doc_id", "text")
    last, last_type = ("ids_crc32", pa.int64()) if checksums else ("ids", pa.binary())
    schema = PIECES.format(rows.schema["doc_id"].dataType.simpleString()) + f", {last} {'long' if checksums else 'binary'}"
    id_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[rows.schema["doc_id"].dataType.simpleString()]
    end = np.array([end_id], dtype="<u4").tobytes()

    def encoded(batches):
        table = token_table(tokenizer_path)
        for part, texts in text_parts(batches, 1):
            ids, words = part.column(0).to_pylist(), list(map(words_of, texts))
            del part
            table.learn(chain.from_iterable(words))
            for doc_id, w in zip(ids, words):
                yield doc_id, np.frombuffer(b"".join(map(table.__getitem__, w)) + end, dtype="<u4")

    def run(batches):
        number, out = TaskContext.get().partitionId() << 33, []

        def batch():
            columns = [pa.array(c, type=t) for c, t in zip(zip(*out), [id_type, *[pa.int64()] * 5, last_type])]
            return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", last])

        for pieces in fill_sequences(encoded(batches), length):
            offset = 0
            for doc_id, at, ids, total in pieces:
                out.append((doc_id, at, len(ids), total, number, offset, zlib.crc32(ids) if checksums else ids.tobytes()))
                offset += len(ids)
            number += 1
            if len(out) >= 2000:
                yield batch()
                out.clear()
        if out:
            yield batch()

    return ordered.select("doc_id", "text").mapInArrow(run, schema)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where every token of the documents lies in sequences of 2048, with a checksum per piece."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return pack_documents(docs, path, checksums=True).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
