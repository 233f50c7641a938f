"""Quality rules for documents: plain counts, and bands of perplexity for each language.

Spark counts how often each four symbols follow each other in all distinct texts, across the borders of words too. From that
comes a modified Kneser-Ney model, which says how many bits a text costs. They are shared out over the words that have a
letter: a document whose words cost far more than is usual in its language is full of symbols, noise or words in no
order, and one whose words cost far less repeats itself.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.llm.batches import add_text_columns, text_parts, without

#: A text is read as bytes, ORDER of them at a time.
ORDER, BITS = 4, 8
SPACE = 0
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"
COLUMNS = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "word_bits": "double",
}


def symbol_table() -> np.ndarray:
    """The symbol of each byte: its own value, so all letters, digits and scripts stay apart; only white space is one symbol."""
    table = np.arange(1 << BITS)
    table[0] = ord(" ")  # whose own place is free, as white space is 0
    table[list(SPACES.encode())] = SPACE
    return table


TABLE = symbol_table()
#: Whether a symbol belongs to a letter or digit.
LETTERED = np.array([b > 127 or chr(b).isalnum() for b in range(1 << BITS)])


def read_symbols(text: bytes) -> np.ndarray:
    return TABLE[np.frombuffer(text, np.uint8)]


def ngrams(symbols: np.ndarray) -> np.ndarray:
    """For each symbol the n-gram that ends with it; before the text there is white space."""
    padded = np.concatenate([np.full(ORDER - 1, SPACE), symbols])
    grams = padded[ORDER - 1 :].copy()
    for back in range(1, ORDER):
        grams |= padded[ORDER - 1 - back : len(padded) - back] << BITS * back
    return grams


def lettered_words(symbols: np.ndarray) -> int:
    """Words with a letter or digit."""
    marks = symbols[LETTERED[symbols] | (symbols == SPACE)] != SPACE
    return int(np.count_nonzero(marks[1:] > marks[:-1]) + marks[:1].sum())


def added_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One table of n-grams and their counts from several."""
    grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(where, weights=np.concatenate([n for _, n in parts]), minlength=len(grams)).astype(np.int64)


def count_ngrams(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each n-gram occurs in all texts (gram, n). Each task adds up its own before the shuffle."""

    def run(batches):
        parts = [(np.empty(0, np.uint32), np.empty(0, np.int64))]
        for _, texts in text_parts(batches, 0):
            joined = (" " * ORDER).join(texts)
            grams = ngrams(read_symbols(joined.encode("utf-8", "replace"))).astype(np.uint32)
            parts.append(np.unique(grams, return_counts=True))
            if sum(len(g) for g, _ in parts[1:]) > max(1_000_000, len(parts[0][0])):
                parts = [added_up(parts)]
        grams, n = added_up(parts)
        yield pa.RecordBatch.from_arrays([pa.array(grams.astype(np.int64)), pa.array(n)], names=["gram", "n"])

    return docs.select(text_col).mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


class CostTable:
    """Costs of n-grams, looked up by hash; not a number for those it doesn't hold. Its size follows theirs."""

    def __init__(self, grams: np.ndarray, costs: np.ndarray):
        self.width = max(4, (2 * len(grams)).bit_length())
        self.held, self.costs = np.full(1 << self.width, -1, np.int64), np.full(1 << self.width, np.nan, np.float32)
        slot = self.first_slot(grams)
        while len(grams):
            free = self.held[slot] < 0
            self.held[slot[free]] = grams[free]
            placed = self.held[slot] == grams
            self.costs[slot[placed]] = costs[placed]
            grams, costs, slot = grams[~placed], costs[~placed], self.next_slot(slot[~placed])

    def first_slot(self, grams: np.ndarray) -> np.ndarray:
        return (grams * 2654435761 & 0xFFFFFFFF) >> max(0, 32 - self.width)

    def next_slot(self, slot: np.ndarray) -> np.ndarray:
        return slot + 1 & (1 << self.width) - 1

    def __getitem__(self, grams: np.ndarray) -> np.ndarray:
        slot = self.first_slot(grams)
        held, found = self.held[slot], self.costs[slot]
        left = np.flatnonzero(held != grams)
        found[left] = np.nan
        left = left[held[left] >= 0]
        slot = slot[left]
        while len(left):
            slot = self.next_slot(slot)
            held = self.held[slot]
            hit = held == grams[left]
            found[left[hit]] = self.costs[slot[hit]]
            on = ~hit & (held >= 0)
            left, slot = left[on], slot[on]
        return found


class KneserNey:
    """Interpolated modified Kneser-Ney model; probabilities and backoffs in sorted arrays, one pair for each order."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        order = np.argsort(keys)
        levels = [(keys[order], counts[order])]
        for length in range(ORDER - 1, 0, -1):  # below the highest order, what counts is how many symbols stand before an n-gram
            levels.insert(0, np.unique(levels[0][0] & (1 << BITS * length) - 1, return_counts=True))
        self.grams, self.backoffs = [], []
        for grams, n in levels:
            below = self.probability(grams & (1 << BITS * len(self.grams)) - 1)
            kept, contexts, backoff = self.discounted(grams, n.astype(np.float64))
            at = np.searchsorted(contexts, grams >> BITS)
            self.grams.append((grams, kept + backoff[at] * below))
            self.backoffs.append((contexts, backoff))

    @staticmethod
    def discounted(grams, n):
        """Probabilities after the discount, and by context what it leaves for the lower order."""
        times = [np.count_nonzero(n == k) for k in range(1, 5)]
        share = times[0] / (times[0] + 2 * times[1]) if times[0] else 0.5
        cut = [k - (k + 1) * share * times[k] / times[k - 1] if times[k - 1] else k / 2 for k in (1, 2, 3)]
        discount = np.clip(cut, 0.1, [0.9, 1.8, 2.7])[np.minimum(n, 3).astype(int) - 1]
        contexts, where = np.unique(grams >> BITS, return_inverse=True)
        total = np.bincount(where, weights=n)
        return (n - discount) / total[where], contexts, np.bincount(where, weights=discount) / total

    def probability(self, keys: np.ndarray) -> np.ndarray:
        """Probability of each n-gram's last symbol, by the highest order built so far."""

        def find(table, wanted, default):
            known, values = table
            at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            return np.where(known[at] == wanted, values[at], default)

        result = np.full(len(keys), 1 / (1 << BITS))
        for level, (grams, backoff) in enumerate(zip(self.grams, self.backoffs), 1):
            own = keys & (1 << BITS * level) - 1
            result = find(grams, own, find(backoff, own >> BITS, 1.0) * result)
        return result

    def cost_table(self) -> CostTable:
        """The cost in bits of the last symbol of every n-gram that occurred."""
        grams, values = self.grams[-1]
        return CostTable(grams, -np.log2(values))

    def total_bits(self, keys: np.ndarray, costs: CostTable) -> float:
        """What the last symbols of these n-grams cost together."""
        own = costs[keys]
        new = np.isnan(own)
        if new.any():
            own[new] = -np.log2(self.probability(keys[new]))
        return float(own.sum(dtype=np.float64))


def fit_model(docs: DataFrame, text_col: str = "text") -> KneserNey:
    """The model of all distinct texts. The driver gets each n-gram once; their number follows the scripts and spellings, not the length of the corpus."""
    counts = count_ngrams(docs.select(text_col).distinct(), text_col).toArrow()
    return KneserNey(counts["gram"].to_numpy(), counts["n"].to_numpy())


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words which occurs more than once."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    n, covered = Counter(windows), 0
    until = 0
    for i, w in enumerate(windows):
        if n[w] > 1:
            covered += i + 3 - max(i, until)
            until = i + 3
    return covered


def measure(docs: DataFrame, model: KneserNey, text_col: str = "text") -> DataFrame:
    """docs with the counts of the rules and the mean cost of a word in bits; null without any word that has a letter or digit."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        costs = shared.value.cost_table()

        def row(text):
            encoded = text.encode("utf-8", "replace")
            symbols, words = read_symbols(encoded), encoded.split()
            lines = [x for x in encoded.split(b"\n") if x.strip()]
            lettered = lettered_words(symbols)
            return (
                len(words),
                len(text) - sum(map(text.count, SPACES)),
                sum(map(text.count, SYMBOLS)),
                len(lines) - len(set(lines)),
                repeated_words(words),
                shared.value.total_bits(ngrams(symbols), costs) / lettered if lettered else None,
            )

        return lambda texts: list(zip(*map(row, texts)))

    return add_text_columns(docs, text_col, COLUMNS, prepare)


def usual_costs(measured: DataFrame) -> DataFrame:
    """For each __lang the median of word_bits (__usual) and how far texts stray from it (__spread), each distinct __text once.

    The spread is that of a single word: the mean of n words strays by its nth root less.
    """
    texts = measured.groupBy("__lang", "__text").agg(F.min("word_bits").alias("word_bits"), F.min("n_words").alias("n_words")).checkpoint()
    usual = texts.groupBy(F.col("__lang").alias("of")).agg(F.percentile_approx("word_bits", 0.5).alias("__usual"))
    away = F.abs(F.col("word_bits") - F.col("__usual")) * F.sqrt("n_words")
    joined = texts.join(F.broadcast(usual), F.col("__lang").eqNullSafe(F.col("of")))
    return joined.groupBy("__lang", "__usual").agg((1.4826 * F.percentile_approx(away, 0.5)).alias("__spread"))


def judge(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", spreads: float = 4.0, tolerance: float = 0.05
) -> DataFrame:
    """docs with the measures of each text, base_failed and kept.

    base_failed: under 50 words, or over half of them in repeated windows of three words. Other
    documents are kept if their mean bits a word lie within their language's band:
    the median of its distinct texts, plus or minus tolerance times that median and
    spreads standard errors of a text of that length, so short texts get more room. A
    null language is a language of its own. A null or empty text fails. Input columns
    of these names are replaced.
    """
    added = [*COLUMNS, "base_failed", "kept"]
    source = without(docs, added)
    model = fit_model(source, text_col)
    measured = measure(source, model, text_col)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    first = measure(source.select(text_col, F.col(lang_col).alias("__lang"), F.xxhash64(text_col).alias("__text")), model, text_col)
    bands = usual_costs(first.where(~failed & F.col("word_bits").isNotNull()))
    usual = docs.sparkSession.createDataFrame(bands.collect(), "__lang string, __usual double, __spread double")
    room = tolerance * F.col("__usual") + spreads * F.col("__spread") / F.sqrt("n_words")
    inside = F.abs(F.col("word_bits") - F.col("__usual")) <= room
    return (
        measured.join(F.broadcast(usual), F.col(lang_col).eqNullSafe(F.col("__lang")), "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
        .select(*[f"`{c}`" for c in source.columns], *added)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang", "text")
    return judge(docs).drop("lang", "text")
