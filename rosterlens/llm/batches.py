"""Helpers for operators that work on texts inside Spark tasks, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
    "array<bigint>": pa.list_(pa.int64()),
}
SLICE_CHARS = 1_000_000


def slices(lengths: Sequence[int], max_chars: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about max_chars together, by their lengths; a longer text is a range of its own."""
    start = size = 0
    for i, length in enumerate(lengths):
        if size and size + length > max_chars:
            yield start, i
            start, size = i, 0
        size += length
    if start < len(lengths):
        yield start, len(lengths)


def text_parts(batches: Iterable[pa.RecordBatch], position: int) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Parts of the batches with their texts, null as the empty text.

    Only one part's texts are Python strings at a time. A batch is let go before the next one is read, once its parts are.
    """
    for batch in batches:
        texts = batch.column(position)
        for start, stop in slices(pc.fill_null(pc.utf8_length(texts), 0).to_pylist()):
            yield batch.slice(start, stop - start), [t or "" for t in texts[start:stop].to_pylist()]
        del batch, texts


def without(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """df without the columns of these names, whatever their case."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def add_text_columns(
    df: DataFrame, text_col: str, columns: dict[str, str], prepare: Callable[[], Callable[[list[str]], Sequence]]
) -> DataFrame:
    """df with further columns computed from its texts; one pass, no shuffle.

    columns maps new names to SQL types; an input column of such a name is replaced.
    prepare() runs once in each task and returns a function from a list of texts to
    one list of values per new column. A null text is passed as the empty text.
    """
    source = without(df, (c for c in columns if c.lower() != text_col.lower()))
    base = source.columns
    position = [c.lower() for c in base].index(text_col.lower())
    keep = [i for i, c in enumerate(base) if c.lower() not in {n.lower() for n in columns}]
    added = StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in columns.items()))
    schema = StructType([source.schema[i] for i in keep] + added.fields)
    types = [ARROW_TYPES[t] for t in columns.values()]
    names = [f.name for f in schema.fields]

    def run(batches):
        compute = prepare()
        for part, texts in text_parts(batches, position):
            made = [pa.array(v, type=t) for v, t in zip(compute(texts), types)]
            yield pa.RecordBatch.from_arrays([part.column(i) for i in keep] + made, names=names)
            del part

    return source.mapInArrow(run, schema)


def checkpointed(df: DataFrame) -> DataFrame:
    """df.checkpoint(), after which the shuffle files that led to it are removed at once, not when Spark's driver next collects garbage.

    So a job of many steps takes the disk of its largest step, not of all of them.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        return df.select("*").checkpoint()  # a DataFrame keeps the setting it was made under
    finally:
        conf.set(setting, before)


class ChunkTable(dict):
    """Values of distinct text chunks: each is computed once and kept for the chunks that follow.

    compute maps a list of new chunks to their values. When the table holds half of max_chunks chunks or max_chars
    characters, it starts afresh, but takes over what recurs from its last state. So its memory is bounded, and
    frequent chunks are computed once however many rare ones pass by.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], max_chunks: int = 1_000_000, max_chars: int = 20_000_000):
        super().__init__()
        self.compute, self.max_chunks, self.max_chars, self.chars = compute, max_chunks, max_chars, 0
        self.last: dict = {}

    def learn(self, chunks: Iterable[str]) -> None:
        """Make sure that every one of these chunks has its value."""
        if 2 * len(self) > self.max_chunks or 2 * self.chars > self.max_chars:
            self.last = dict(self)
            self.clear()
            self.chars = 0
        missing = [c for c in set(chunks) if c not in self]
        self.chars += sum(map(len, missing))
        new = []
        for chunk in missing:
            if chunk in self.last:
                self[chunk] = self.last[chunk]
            else:
                new.append(chunk)
        if new:
            self.update(zip(new, self.compute(new)))
