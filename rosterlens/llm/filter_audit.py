"""How filters for documents interact: what each removes, alone and after the others, in every order.

Texts are read once, as bytes, by a transducer with two states: outside and inside a word. Two tables say what each
byte does. The state after a byte depends on the byte alone, so numpy looks up all bytes of a batch at once. The words
it marks go into a hash table that compares whole words. Documents then count only as groups with the same outcome, so
all orders of the filters are tried on a small table.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from hashlib import sha256
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: What a byte can be.
SPACE, PLAIN, CAPITAL, SYMBOL, CONTINUATION = range(5)
#: What the transducer notes at a byte.
STARTS_WORD, ENDS_WORD, IS_CAPITAL, IS_SYMBOL, CONTINUES = 1, 2, 4, 8, 16
SYMBOLS = b"#$%&*|"

#: The five filters: a document fails where its condition holds. Each is named by one letter.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "n_symbols > 0",
}
COPY_FILTER = "E"
MEASURES = ["n_words", "n_distinct", "n_capitals", "n_chars", "n_symbols"]


def byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """The kind of each byte, and what to note for each state and kind."""
    kinds = np.full(256, PLAIN, np.uint8)
    kinds[list(b" \t\n\x0b\x0c\r")] = SPACE
    kinds[ord("A") : ord("Z") + 1] = CAPITAL
    kinds[list(SYMBOLS)] = SYMBOL
    kinds[0x80:0xC0] = CONTINUATION
    notes = np.zeros((2, 5), np.uint8)
    notes[:, [CAPITAL, SYMBOL, CONTINUATION]] = IS_CAPITAL, IS_SYMBOL, CONTINUES
    notes[0, 1:] |= STARTS_WORD
    notes[1, SPACE] = ENDS_WORD
    return kinds, notes


KINDS, NOTES = byte_tables()


def measure_texts(data: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """The measures of texts that lie one after another in data: one array for each of MEASURES.

    Text i has the bytes from bounds[i] to bounds[i + 1].
    """
    kinds = KINDS[data]
    inside = kinds != SPACE
    before = np.concatenate([[False], inside[:-1]])
    filled = bounds[1:] > bounds[:-1]
    before[bounds[:-1][filled]] = False
    notes = NOTES[before.view(np.uint8), kinds]

    def places(note):
        return np.flatnonzero(notes & note)

    def per_text(at):
        return np.diff(np.searchsorted(at, bounds))

    last = bounds[1:][filled]
    starts = places(STARTS_WORD)
    ends = np.sort(np.concatenate([places(ENDS_WORD), last[inside[last - 1]]]))
    content, until = data.tobytes(), np.searchsorted(starts, bounds).tolist()
    spans = list(map(slice, starts.tolist(), ends.tolist()))
    distinct = [len(set(map(content.__getitem__, spans[a:b]))) for a, b in zip(until, until[1:])]
    n_chars = np.diff(bounds) - per_text(places(CONTINUES))
    return per_text(starts), np.array(distinct, np.int64), per_text(places(IS_CAPITAL)), n_chars, per_text(places(IS_SYMBOL))


def pieces(bounds: np.ndarray, most: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of texts of at most so many bytes together; a longer text is a range of its own."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + most, "right")) - 1)
        yield start, stop
        start = stop


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """docs without their texts, with the MEASURES of each text and its SHA-256 (text_digest). A null text counts as empty."""
    others = [c for c in docs.columns if c not in (text_col, *MEASURES, "text_digest")]
    source = docs.select(*others, F.coalesce(F.encode(text_col, "utf-8"), F.lit(b"")).alias("content"))
    schema = ", ".join(f"`{c}` {t}" for c, t in source.dtypes[:-1]) + "".join(f", {m} bigint" for m in MEASURES) + ", text_digest binary"

    def run(batches):
        for batch in batches:
            texts = batch.column(len(others)).cast(pa.large_binary())
            bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
            for start, stop in pieces(bounds):
                part, own = data[bounds[start] : bounds[stop]], bounds[start : stop + 1] - bounds[start]
                digests = [sha256(part[a:b]).digest() for a, b in zip(own, own[1:])]
                made = [*map(pa.array, measure_texts(part, own)), pa.array(digests, pa.binary())]
                kept = batch.slice(start, stop - start).columns[:-1]
                yield pa.RecordBatch.from_arrays([*kept, *made], names=[*others, *MEASURES, "text_digest"])

    return source.mapInArrow(run, schema.removeprefix(", "))


def outcomes(measured: DataFrame, conditions: Mapping[str, str], groups: list[str], id_col: str = "doc_id") -> DataFrame:
    """How many documents (n) of each group fail which filters (failed, one bit for each condition, then one for copies).

    A copy has the same text as a document with a smaller id, or as an earlier one of the same id; null ids come last.
    Equal documents are counted together before they are shuffled, and a text's first document is told apart afterwards.
    """
    failed = sum((F.when(F.expr(c), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(conditions.values())), F.lit(0))
    copy = 1 << len(conditions)
    alike = measured.groupBy("text_digest", failed.alias("failed"), *groups).agg(F.count(F.lit(1)).alias("n"), F.min(id_col).alias("id"))
    cell = F.struct(*groups, "n")
    texts = alike.groupBy("text_digest", "failed").agg(
        F.collect_list(cell).alias("cells"), F.min(F.struct(F.col("id").isNull().alias("late"), "id", *groups)).alias("first")
    )

    def row(source: Column, failed: Column, n: Column) -> Column:
        return F.struct(*[source[g].alias(g) for g in groups], failed.alias("failed"), n.alias("n"))

    as_copies = F.transform("cells", lambda c: row(c, F.col("failed") + copy, c["n"]))
    first = F.col("first")
    corrected = F.array(row(first, F.col("failed") + copy, F.lit(-1).cast("long")), row(first, F.col("failed"), F.lit(1).cast("long")))
    return texts.select(F.inline(F.concat(as_copies, corrected))).groupBy(*groups, "failed").agg(F.sum("n").alias("n"))


def try_orders(counts: DataFrame, letters: str, part_col: str = "part") -> DataFrame:
    """For every part, order of the filters and step: what the step's filter does to the documents that are left.

    counts holds n documents for each part, failed (one bit for each letter), good and toxic.
    """
    orders = F.explode(F.array(*[F.lit("".join(p)) for p in permutations(letters)]))
    rows = counts.withColumn("filter_order", orders).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
    bit = f"shiftleft(1, locate({{}}, '{letters}') - 1)"
    rows = rows.withColumn("letter", F.expr("substring(filter_order, step, 1)")).withColumns({
        "own": F.expr(bit.format("letter")),
        "earlier": F.expr(f"aggregate(split(left(filter_order, step - 1), ''), 0, (m, x) -> m | if(x = '', 0, {bit.format('x')}))"),
    })

    def total(condition: str) -> Column:
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col("n"))), F.lit(0))

    removed = "failed & own != 0 and failed & earlier = 0"
    steps = rows.groupBy(part_col, "filter_order", "step", "letter").agg(
        total("failed & (own | earlier) = 0").alias("kept"),
        total(removed).alias("removed"),
        total("failed & own != 0 and failed & earlier != 0").alias("redundant"),
        total("failed = own").alias("unique_fails"),
        total(f"{removed} and good").alias("good_lost"),
        total(f"{removed} and toxic").alias("toxic_lost"),
    )
    return steps.withColumn("shapley", F.sum("removed").over(Window.partitionBy(part_col, "letter"))).drop("letter")


def audit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """The effect of the five filters in all 120 orders: part, filter_order, step (1 to 5) and counts of documents.

    kept: left after this step. removed: taken out by it. redundant: would fail here, but an earlier step took them out.
    unique_fails: fail this filter only. good_lost and toxic_lost: removed here, with the label quality = 1 or toxic = 1. shapley:
    what the filter removes in all orders together, at any step. A part is a value of part_col, null as the empty text; each
    has a row for every order and step. A null or empty text has no words and fails A; further such texts are copies. Labels
    that repeat an id count together, and documents without labels are neither good nor toxic. Without documents the result is empty.
    """
    measured = measure(docs.select(F.col(id_col).alias("doc_id"), F.coalesce(part_col, F.lit("")).alias("part"), F.col(text_col).alias("text")))
    marks = labels.groupBy(F.col(id_col).alias("doc_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = measured.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    return try_orders(outcomes(marked, FILTERS, ["part", "good", "toxic"]), "".join(FILTERS) + COPY_FILTER)


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all stored documents, by language."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit(docs.select("doc_id", "lang", "text"), labels.select("doc_id", "quality", "toxic"))
