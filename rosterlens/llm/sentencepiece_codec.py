"""SentencePiece encoding and decoding through a table of distinct marked words.

A SentencePiece model writes each space as the marker U+2581 and puts one before the
text. Where no piece holds a marker behind another character, a marked word is segmented alike in
every text. So each task segments every distinct marked word once and joins the stored ids
by position; the texts themselves never leave their partition.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rosterlens.llm.batches import ChunkTable, add_text_columns, without

MARKER = "▁"
SPACED_WORD = re.compile(" +[^ ]*")


@lru_cache(maxsize=2)
def load_model(path: str) -> SentencePieceProcessor:
    """The model; raises ValueError where its words can't be segmented on their own."""
    model = SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    if any(MARKER in p.lstrip(MARKER) for p in pieces):
        raise ValueError(f"{path}: a piece crosses a whitespace marker")
    return model


@lru_cache(maxsize=2)
def word_table(path: str) -> ChunkTable:
    """Ids of words without their first marker, packed as little-endian unsigned 32-bit integers."""
    model = load_model(path)

    def segment(words):
        for word, ids in zip(words, model.encode(words, num_threads=1)):
            yield np.array(ids if word else [model.piece_to_id(MARKER)], dtype="<u4").tobytes()

    return ChunkTable(segment, max_chunks=400_000)


def marked_words(text: str) -> list[str]:
    """The text's words, each with the spaces before it but the first, which is its marker."""
    if not text:
        return []
    text = text.replace(MARKER, " ")
    words = text.split(" ")
    return [w[1:] for w in SPACED_WORD.findall(" " + text)] if "" in words else words


def encode_documents(docs: DataFrame, model_path: str, text_col: str = "text", begin_end: bool = True) -> DataFrame:
    """docs with n_tokens and ids: the text's ids, packed as little-endian unsigned 32-bit integers.

    begin_end puts the model's begin and end ids around them. A null or empty text has no
    other ids. An input column named n_tokens or ids is replaced.
    """

    def prepare():
        model, table = load_model(model_path), word_table(model_path)
        first, last = (np.array([i], dtype="<u4").tobytes() if begin_end else b"" for i in (model.bos_id(), model.eos_id()))

        def encode(texts):
            words = [marked_words(t) for t in texts]
            table.learn(chain.from_iterable(words))
            ids = [first + b"".join(map(table.__getitem__, w)) + last for w in words]
            return [len(x) // 4 for x in ids], ids

        return encode

    return add_text_columns(docs, text_col, {"n_tokens": "bigint", "ids": "binary"}, prepare)


@lru_cache(maxsize=2)
def piece_bytes(path: str) -> list[bytes | None]:
    """UTF-8 of each piece, a space for each marker; None where only the model knows what to write."""
    model = load_model(path)

    def text_of(i):
        if model.is_control(i):
            return b""
        if model.is_unknown(i) or model.is_unused(i):
            return None
        piece = model.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace(MARKER, " ").encode()

    return [text_of(i) for i in range(model.get_piece_size())]


def decode_ids(packed: bytes, model_path: str) -> str:
    """The text of packed ids, as the model's own decoder writes it."""
    ids = np.frombuffer(packed, dtype="<u4").tolist()
    try:
        text = b"".join(map(piece_bytes(model_path).__getitem__, ids)).decode()
    except (TypeError, UnicodeDecodeError):  # unknown pieces, or bytes that are no UTF-8
        return load_model(model_path).decode(ids)
    model = load_model(model_path)
    first = next((i for i in ids if not model.is_control(i)), model.bos_id())
    return text[1:] if model.id_to_piece(first).startswith(MARKER) else text


def decode_documents(docs: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """docs with decoded: the text of its packed ids; null ids give the empty text.

    An input column named decoded is replaced.
    """
    import pyarrow as pa
    from pyspark.sql.types import StructType

    source = without(docs, ["decoded"])
    position, names = source.columns.index(ids_col), [*source.columns, "decoded"]

    def run(batches):
        for batch in batches:
            texts = [decode_ids(x or b"", model_path) for x in batch.column(position).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, type=pa.string())], names=names)

    return source.mapInArrow(run, StructType([*source.schema.fields]).add("decoded", "string"))


def round_trip_digests(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token count and digests of ids and decoded text."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_documents(docs, path).select("doc_id", "n_tokens", "ids")
    return decode_documents(encoded, path).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
