"""Spelling variants: words that differ by one letter, and the usual form that each belongs to.

All words are put into two tries, one of the words and one of the words read backwards, and their nodes are numbered.
Leaving out a letter of a word leaves a prefix and a suffix, that is a pair of node numbers. Words that share such a
pair differ in this letter only; a word whose own halves form the pair lacks it. So neighbours are exact matches of
two integers, whatever the length of the words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

#: What a word may consist of, after A to Z are in lower case; a word is an unbroken run of these letters.
LETTER = "[a-zÀ-ÿ]"


def lower_ascii(text: str) -> str:
    """The text with A to Z in lower case and all other letters as they are."""
    return text.encode("utf-8", "replace").lower().decode("utf-8")


def few_rows(batches: Iterable[pa.RecordBatch], rows: int = 200) -> Iterable[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds few texts as Python strings."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def count_words(docs: DataFrame, text_col: str = "text", min_chars: int = 5, min_count: int = 3, held: int = 200_000) -> DataFrame:
    """Distinct words (word, n) of at least min_chars letters and min_count occurrences in all texts together.

    Each task adds up its own words and passes them on when it holds so many.
    """
    find = re.compile(f"{LETTER}{{{min_chars},}}").findall

    def run(batches):
        counts = Counter()

        def passed_on():
            columns = [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

        for texts in few_rows(batches):
            for text in texts.column(0).to_pylist():
                counts.update(find(lower_ascii(text or "")))
                if len(counts) > held:
                    yield passed_on()
                    counts.clear()
        yield passed_on()

    counted = docs.select(text_col).mapInArrow(run, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def shared_letters(a: str, b: str) -> int:
    """Length of the longest common prefix."""
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return i
    return min(len(a), len(b))


def number_slice(batches: Iterable[pa.RecordBatch], position: int) -> Iterable[pa.RecordBatch]:
    """Adds to sorted words the trie nodes of all their prefixes, numbered from 1 within the task; 0 is the root."""
    task, last, path, made = TaskContext.get().partitionId(), "", [0], 0
    for batch in batches:
        paths = []
        for word in batch.column(position).to_pylist():
            shared = shared_letters(last, word)
            new = len(word) - shared
            path = path[: shared + 1] + list(range(made + 1, made + new + 1))
            last, made = word, made + new
            paths.append(path)
        columns = [*batch.columns, pa.array(paths, pa.list_(pa.int64())), pa.array([task] * len(paths), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "nodes", "slice"])


def number_nodes(words: DataFrame, word_col: str, node_col: str) -> DataFrame:
    """words with the trie nodes of each word's prefixes, from the root (0) to the word itself; numbers rise with the sorted words.

    Each task numbers a range of the sorted words. Where two ranges meet, they share the prefixes that the last word of
    one and the first of the next have in common; the driver settles this from one row for each range.
    """
    schema = StructType([*words.schema.fields, StructField("nodes", ArrayType(LongType())), StructField("slice", LongType())])
    ordered = words.repartitionByRange(word_col).sortWithinPartitions(word_col)
    numbered = ordered.mapInArrow(partial(number_slice, position=words.columns.index(word_col)), schema).checkpoint()
    ends = numbered.groupBy("slice").agg(
        F.min(word_col).alias("first"), F.max(F.struct(word_col, "nodes")).alias("last"), F.max(F.element_at("nodes", -1)).alias("made")
    )
    joints, last, path, offset = [], "", [0], 0
    for row in sorted(ends.collect(), key=lambda r: r.first):
        common = path[: shared_letters(last, row.first) + 1]
        joints.append((row.slice, common, offset))
        last, local = row.last
        path = [common[x] if x < len(common) else x + offset for x in local]
        offset += row.made
    joints = words.sparkSession.createDataFrame(joints, "slice long, common array<long>, offset long")
    settled = "transform(nodes, x -> if(x < size(common), common[int(x)], x + offset))"
    return numbered.join(F.broadcast(joints), "slice").select(*words.columns, F.expr(settled).alias(node_col))


def node_pairs(words: DataFrame) -> DataFrame:
    """Rows (prefix, suffix, gap, first, id, n) of each word's halves.

    gap: a letter is left out between them, else they are the whole word. first: the letter before is another one. Leaving
    out any letter of a run of equal ones gives the same, so only the first of them counts when words differ in length.
    """
    halves = """inline(transform(sequence(0, 2 * length(word)), i -> struct(
        starts[int(i / 2)] as prefix, ends[length(word) - int((i + 1) / 2)] as suffix, i % 2 = 1 as gap,
        i = 1 or (i % 2 = 1 and letters[int(i / 2)] != letters[int(i / 2) - 1]) as first)))"""
    return words.withColumn("letters", F.split("word", "")).selectExpr("id", "n", halves)


def near_words(words: DataFrame) -> DataFrame:
    """For each word (id) with a near one: how many it has, and the most frequent as near (n, -id); the least id of equals.

    Words that share a pair differ in one letter, so a pair has at most as many words as there are letters. They are
    compared with the best two of them, never with each other.
    """
    entry = F.struct("n", (-F.col("id")).alias("minus_id"))
    pairs = node_pairs(words).groupBy("prefix", "suffix").agg(
        F.sort_array(F.collect_list(F.when(F.col("gap"), F.struct(entry.alias("w"), "first"))), asc=False).alias("longer"),
        F.max(F.when(~F.col("gap"), entry)).alias("whole"),
    )
    replaced = "transform(longer, x -> struct(-x.w.minus_id as id, size(longer) - 1L as near, if(x.w = longer[0].w, longer[1].w, longer[0].w) as best))"
    inserted = "transform(filter(longer, x -> x.first), x -> struct(-x.w.minus_id as id, 1L as near, whole as best))"
    deleted = "array(struct(-whole.minus_id as id, bigint(size(filter(longer, x -> x.first))) as near, filter(longer, x -> x.first)[0].w as best))"
    found = pairs.where("size(longer) > 1 or (size(longer) = 1 and whole is not null)").selectExpr(
        f"""inline(concat(if(size(longer) > 1, {replaced}, array()), if(whole is not null, {inserted}, array()),
                          if(whole is not null and exists(longer, x -> x.first), {deleted}, array())))"""
    )
    return found.groupBy("id").agg(F.sum("near").alias("n_near"), F.max("best").alias("best"))


def follow(links: DataFrame) -> DataFrame:
    """links (id, form) with the last form of each chain as root.

    Every round doubles the steps taken, so a chain of k forms takes about log2(k) rounds.
    """
    roots = links.select("id", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        stepped = roots.join(onward, "root", "left").select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        roots = stepped.checkpoint()
        if roots.where("moved").isEmpty():
            return roots.select("id", "root")


def group_variants(docs: DataFrame, text_col: str = "text", min_chars: int = 5, min_count: int = 3, ratio: float = 2.0) -> DataFrame:
    """Every frequent word with its usual form: word, form, root, n, n_near, form_n.

    Words are runs of Latin letters with A to Z in lower case, of at least min_chars letters and min_count occurrences (n).
    Two are near if one letter inserted, deleted or replaced turns one into the other. form is the most frequent near word
    (of equals the first in code-point order) if it occurs ratio times as often or more, else null; ratio must be above 1.
    root is where the forms lead to in the end, the word itself if it has none. Null and empty texts have no words;
    without any frequent word the result is empty. Other columns of docs play no part.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could lead back to where they started")
    words = number_nodes(count_words(docs.select(text_col), text_col, min_chars, min_count), "word", "starts")
    words = words.withColumns({"id": F.element_at("starts", -1), "backwards": F.reverse("word")})
    words = number_nodes(words, "backwards", "ends").drop("backwards").checkpoint()
    near = near_words(words).select("id", "n_near", F.col("best.n").alias("form_n"), (-F.col("best.minus_id")).alias("form"))
    judged = (
        words.select("id", "word", "n").join(near, "id", "left")
        .withColumn("usual", F.coalesce(F.col("form_n") >= ratio * F.col("n"), F.lit(False)))
        .select("id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *[F.when(F.col("usual"), F.col(c)).alias(c) for c in ("form", "form_n")])
        .checkpoint()
    )
    roots = follow(judged.where("form is not null").select("id", "form"))
    names = words.select(F.col("id").alias("form"), F.col("word").alias("form_word"))
    root_names = words.select(F.col("id").alias("root"), F.col("word").alias("root_word"))
    led = judged.where("form is not null").join(roots, "id").join(names, "form").join(root_names, "root")
    result = ["word", "form", "root", "n", "n_near", "form_n"]
    return led.select("word", F.col("form_word").alias("form"), F.col("root_word").alias("root"), *result[3:]).unionByName(
        judged.where("form is null").select("word", F.lit(None).cast("string").alias("form"), F.col("word").alias("root"), *result[3:])
    )
