"""Exact token counts of every prefix of a text under a byte-level BPE tokenizer.

The encoding of a prefix ends in exactly one token, and what stands before that token is the encoding
of a shorter prefix. So one pass over a word finds the last token of each of its prefixes:
the one that byte-pair merging leaves whole behind the last token of what precedes it. Words recur, so each
task works out every distinct word once. The counts are stored with the text and answer
later questions about budgets and truncation without encoding anything again.
"""

from __future__ import annotations

import gc
import json
import os
import re
from array import array
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.llm.batches import ChunkTable, add_text_columns

#: Unicode's white space, as the tokenizer's split pattern understands \s.
SPACE = r"\t-\r \x85\xa0  -     　"
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
LEADING_SPACE = re.compile(f"[{SPACE}]*")
WORD = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)


def byte_letters() -> dict[int, int]:
    """What byte-level vocabularies write for bytes that aren't printable: the code points from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in shown)}


class PrefixCounter:
    """Token counts of all prefixes of short texts, for one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.rank = {tuple(p): i for i, p in enumerate(pairs)}
        self.tokens = set(spec["model"]["vocab"])
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.split_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.letters = byte_letters()
        self.made = {a + b: (i, (a, b)) for (a, b), i in self.rank.items()}
        self.whole = {t for t in self.tokens if self.merge(t) == [t]}
        self.endings = ahocorasick.Automaton()
        for token in self.whole:
            self.endings.add_word(token, token)
        self.endings.make_automaton()
        self.apart = lru_cache(maxsize=1 << 18)(self.stays_apart)  # the same tokens meet over and over
        self.words = ChunkTable(lambda words: map(self.count_word, words), max_chunks=500_000)

    def merge(self, letters: str) -> list[str]:
        """Plain byte-pair merging: the pair of lowest rank first, the leftmost of equals."""
        parts = list(letters)
        while len(parts) > 1:
            rank, i = min((self.rank.get(p, len(self.rank)), i) for i, p in enumerate(zip(parts, parts[1:])))
            if rank == len(self.rank):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def stays_apart(self, before: str, token: str) -> bool:
        """Whether merging leaves these two tokens as they are when one follows the other.

        Undoes both tokens' merges from the last to the first. They'd have been joined if the
        pieces that meet at their border form a pair that is merged before the next undone merge.
        """
        left, right, limit = before, token, len(self.rank)
        while self.rank.get((left, right), limit) >= limit:
            made_left, made_right = self.made.get(left), self.made.get(right)
            if made_left and (not made_right or made_left[0] > made_right[0]):
                limit, left = made_left[0], made_left[1][1]
            elif made_right:
                limit, right = made_right[0] + 1, made_right[1][0]  # of equal pairs the left one is merged first
            else:
                return True
        return False

    def count_word(self, word: str) -> list[int]:
        """Token counts of the prefixes of a word that the split pattern keeps together."""
        if len(word) == 3 and word[0] == "'" and word[1:] in ("re", "ve", "ll"):
            return [1, 2, 1]  # cut short, it's no contraction and splits behind the apostrophe
        data = word.encode("utf-8", "surrogatepass")
        text = data.decode("latin-1").translate(self.letters)
        last, count = [""], [0]
        for at, token in self.endings.iter(text):  # every token that ends at each byte, in the order of these bytes
            if at + 1 == len(last):
                before = at + 1 - len(token)
                if not before or self.apart(last[before], token):
                    last.append(token)
                    count.append(count[before] + 1)
        if len(last) <= len(text):
            raise ValueError(f"no token ends {word[:50]!r}")
        if len(data) == len(word):
            return count[1:]
        return [count[i] for i in range(1, len(data) + 1) if i == len(data) or data[i] & 0xC0 != 0x80]

    def plain_counts(self, chunk: str) -> list[int]:
        """Token counts of the prefixes of white space followed by other characters."""
        space = LEADING_SPACE.match(chunk).end()
        words = [*WORD.finditer(chunk)]
        self.words.learn([chunk[:space], *(m[0] for m in words)])
        counts = [*self.words[chunk[:space]]]
        before = 0
        for m in words:
            own = self.words[m[0]]
            counts += [before + n for n in own[max(0, len(counts) - m.start()) :]]
            before += own[-1]
        return counts

    def totals(self, chunks: list[str]) -> list[int]:
        """Token count of each whole chunk: the count at the last prefix of each of its words, and one for each special token."""
        found = []
        for chunk in chunks:
            special = self.split_special.findall(chunk) if self.special else ()
            plain = self.split_special.split(chunk) if special else (chunk,)
            found.append((len(special), [w for part in plain for w in WORD.findall(part)]))
        self.words.learn(chain.from_iterable(words for _, words in found))
        return [n + sum(self.words[w][-1] for w in words) for n, words in found]

    def steps(self, chunk: str) -> bytes:
        """For each character of the chunk, by how much it changes the count, as 16-bit integers."""
        counts, start = [], 0
        for m in self.split_special.finditer(chunk) if self.special else ():
            before = counts[-1] if counts else 0
            size = m.start() - start
            own = [0, *self.plain_counts(chunk[start : m.end() - 1])]
            counts += [before + n for n in own[1:]] + [before + own[size] + 1]
            start = m.end()
        if start < len(chunk):
            before = counts[-1] if counts else 0
            counts += [before + n for n in self.plain_counts(chunk[start:])]
        return array("h", [b - a for a, b in zip([0, *counts], counts)]).tobytes()


@lru_cache(maxsize=2)
def chunk_table(path: str, every_prefix: bool) -> ChunkTable:
    """Steps of each distinct chunk, or only its token count."""
    counter = PrefixCounter(path)

    def compute(chunks):
        gc.disable()  # counting makes many small objects but no cycles, and looking for some took nearly half of the time
        try:
            return list(map(counter.steps, chunks)) if every_prefix else counter.totals(chunks)
        finally:
            gc.enable()

    return ChunkTable(compute)


def with_prefix_counts(docs: DataFrame, tokenizer_path: str, text_col: str = "text", every_prefix: bool = True) -> DataFrame:
    """docs with n_tokens and token_steps, the change of the count at each code point.

    The sum of the first k steps (16-bit little-endian integers) is the token count of the
    text's first k code points, as the tokenizer gives it for them alone. Without every_prefix, only the
    last prefix, the whole text, is counted and token_steps left out, which are twice as long as the texts. A special
    token's string counts as that one token. A null or empty text has 0 tokens. Input columns of these names are replaced.
    """

    def prepare():
        table = chunk_table(tokenizer_path, every_prefix)

        def count(texts):
            chunks = [CHUNK.findall(t) for t in texts]
            table.learn(chain.from_iterable(chunks))
            if not every_prefix:
                return [[sum(map(table.__getitem__, c)) for c in chunks]]
            steps = [b"".join(map(table.__getitem__, c)) for c in chunks]
            return [int(np.frombuffer(s, dtype="<i2").sum(dtype=np.int64)) for s in steps], steps

        return count

    columns = {"n_tokens": "bigint"} | ({"token_steps": "binary"} if every_prefix else {})
    return add_text_columns(docs, text_col, columns, prepare)


def longest_within(text: Column, token_steps: Column, budget: int) -> Column:
    """The longest prefix of the text that has at most budget tokens, from its stored steps."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, steps: pd.Series) -> pd.Series:
        def one(text, packed):
            fits = np.flatnonzero(np.cumsum(np.frombuffer(packed or b"", dtype="<i2"), dtype=np.int64) <= budget)
            return (text or "")[: fits[-1] + 1 if len(fits) else 0]

        return pd.Series([one(t, s) for t, s in zip(texts, steps)], dtype=object)

    return cut(text, token_steps)


def token_budget(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None, limit: int = 512) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the token limit."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return with_prefix_counts(docs, path, every_prefix=False).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
