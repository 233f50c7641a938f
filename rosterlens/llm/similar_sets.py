"""Groups of near-duplicate documents by an exact join on the Jaccard similarity of their word n-grams.

The universe of hashed n-grams is cut into ranges, more of them for larger sets. Two sets that differ in fewer
n-grams than there are ranges agree in at least one range, so documents only meet where the hashes of
all their n-grams in a range are equal. Ranges in which a set has nothing tell nothing; a set with too many of
them is also found by its one-deletion neighbourhoods. Every pair found is checked on the full sets.
"""

from __future__ import annotations

import math
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_64_intdigest

from rosterlens.llm.batches import add_text_columns, checkpointed

MIX = np.uint64(0x9E3779B97F4A7C15)
#: Tables of up to so many ids are sent to all executors; larger ones are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: Small tables are kept in few files: one for each core, or for each so many rows if that is more.
ROWS_A_FILE = 50_000
#: Under keys of more nodes than this, pairs are found by their rarest differences from one of the nodes instead.
SMALL_KEY = 10


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def ngram_set(text: str, n: int) -> np.ndarray:
    """Sorted 64-bit hashes of the text's distinct n-grams of words, A-Z in lower case; of all words if there are fewer than n."""
    words = text.encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(n, len(words))
    grams = np.full(len(words) - width + 1 if width else 0, width, np.uint64)
    for i in range(width):
        grams = mixed(grams * MIX + hashes[i : len(hashes) - width + 1 + i])
    return np.unique(grams)


def described(sets: list[np.ndarray]) -> list[list]:
    """Sizes of the sets, and for each the hash of its content that stands for it; null if it is empty."""
    nodes = [int.from_bytes(xxh3_64_digest(s.tobytes()), "big", signed=True) if len(s) else None for s in sets]
    return [list(map(len, sets)), nodes]


class Band(NamedTuple):
    """Sizes of sets that are indexed together, and the number of ranges for them."""

    least: int
    most: int
    ranges: int
    spare: int


@lru_cache(maxsize=None)
def band(number: int, percent: int) -> Band:
    """Sets of neighbouring bands can be similar, others can't.

    Of similar sets up to the size most, at most `differ` n-grams are in one set only. Each spare range
    lets a set have one range without n-grams. Their number is what costs the fewest index
    rows: more ranges mean a row each, too few mean a row for each n-gram of the sets that lack some.
    """
    least = band(number - 1, percent).most + 1 if number else 1
    most = least * 100 // percent
    differ = 2 * most * (100 - percent) // (100 + percent)

    def rows(spare):
        ranges = differ + 1 + spare
        empty = math.exp(-least * percent / 100 / ranges)
        enough = sum(math.comb(ranges, k) * empty**k * (1 - empty) ** (ranges - k) for k in range(spare + 1)) if ranges < 900 else 1
        return ranges + (1 - enough) * most

    likely = least * percent / 100
    start = math.ceil((differ + 1) * math.exp(-likely / (differ + 1)) * 2) if differ >= 800 else 0
    spare = start if differ >= 800 else min(range(differ // 4 + 3), key=rows)
    return Band(least, most, differ + 1 + spare, spare)


def band_of(size: int, percent: int) -> int:
    number = 0
    while band(number, percent).most < size:
        number += 1
    return number


def index_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys under which a set meets all similar sets, in its own band and as the smaller set in the next."""
    keys = []
    number = band_of(len(grams), percent)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(grams), dtype=np.uint64)])
    for tag in (number, number + 1):
        _, _, ranges, spare = band(tag, percent)
        place = ((grams >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        cuts = np.searchsorted(place, np.arange(ranges + 1, dtype=np.uint64))
        full = np.flatnonzero(np.diff(cuts))
        label = mixed(full.astype(np.uint64) + np.uint64(tag << 32))
        own = sums[cuts[full + 1]] - sums[cuts[full]]
        keys.append(mixed(own + label))
        if ranges - len(full) > spare:
            if ranges > 16:  # one n-gram less in each range
                which = np.repeat(np.arange(len(full)), np.diff(cuts)[full])
                keys.append(mixed(own[which] - mixed(grams) + label[which]))
            else:  # so few ranges may all differ twice; similar sets share one of their first n-grams
                keys.append(mixed(grams[: len(grams) - -(-len(grams) * percent // 100) + 1] + np.uint64(tag)))
    return np.concatenate(keys)


def meeting_nodes(index: DataFrame) -> DataFrame:
    """Rows (key, node, size) of the keys that several nodes share, each node once a key, and first: the key's first node."""
    ordered = index.repartition("key").sortWithinPartitions("key", "node")

    def run(batches):
        held = None  # the last row so far, and whether its key was already seen to be shared
        first = None
        for batch in batches:
            key, node, size = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            if held is not None:
                key, node, size = (np.concatenate([[a], b]) for a, b in zip(held[:3], (key, node, size)))
            new = np.ones(len(key), bool)
            new[1:] = (key[1:] != key[:-1]) | (node[1:] != node[:-1])
            key, node, size = key[new], node[new], size[new]
            starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            leader = np.repeat(node[starts], np.diff(np.append(starts, len(key))))
            if first is not None and key[0] == first[0]:
                leader[: starts[1] if len(starts) > 1 else None] = first[1]
            shared = leader != node
            shared[:-1] |= key[1:] == key[:-1]
            first = (key[-1], leader[-1])
            held = (key[-1], node[-1], size[-1])
            out = shared.copy()
            out[-1] = False  # comes again with the next rows
            yield pa.RecordBatch.from_arrays([pa.array(c[out]) for c in (key, node, size, leader)], names=["key", "node", "size", "first"])
        if held is not None and first[1] != held[1]:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*held, first[1])], names=["key", "node", "size", "first"])

    return ordered.mapInArrow(run, "key long, node long, size long, first long")


def gathered(df: DataFrame, most: int) -> DataFrame:
    """df, which has at most `most` rows, in no more partitions than they need."""
    return df.coalesce(max(df.sparkSession.sparkContext.defaultParallelism, most // ROWS_A_FILE))


def stored(df: DataFrame, most: int) -> DataFrame:
    """A checkpoint of df, which has at most `most` rows, in no more files than they need."""
    return checkpointed(gathered(df, most))


def joined_ids(df: DataFrame, ids: DataFrame, on: str, how: str) -> DataFrame:
    """df joined with a table of ids, which is broadcast only if it is small."""
    return df.join(F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids, on, how)


def odd_sketch(grams: np.ndarray) -> bytes:
    """The set's size, then for each of at least two places an n-gram whether an odd number of them falls there, as bits."""
    places = max(256, 1 << (2 * len(grams)).bit_length())
    odd = np.bincount((grams & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
    return len(grams).to_bytes(8, "little") + np.packbits(odd.astype(bool)).tobytes()


def node_sets(docs: DataFrame, n: int) -> DataFrame:
    """node, grams (its n-gram set as bytes) and sketch (a few bits for each of them)."""

    def describe(texts):
        sets = [ngram_set(t, n) for t in texts]
        return [[s.tobytes() for s in sets], [odd_sketch(s) for s in sets]]

    return add_text_columns(docs, "text", {"grams": "binary", "sketch": "binary"}, lambda: describe).drop("text")


def common_grams(x: bytes, y: bytes) -> tuple[int, int, int]:
    """How many n-grams two sets have in common, and their sizes."""
    x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
    return len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y)


def common_at_most(x: bytes, y: bytes) -> tuple[int, int, int]:
    """How many n-grams two sets can have in common by their sketches, and their sizes: each odd bit takes an n-gram that one set lacks."""
    in_x, in_y = int.from_bytes(x[:8], "little"), int.from_bytes(y[:8], "little")
    short, long = sorted((np.frombuffer(x, np.uint8, offset=8), np.frombuffer(y, np.uint8, offset=8)), key=len)
    folded = np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0)
    differ = int(np.bitwise_count(folded ^ short).sum())
    return (in_x + in_y - differ) // 2, in_x, in_y


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int, most: int) -> DataFrame:
    """The pairs (a, b) of nodes whose sets are similar. The short sketches rule out most others before whole sets are sent."""

    def kept(pairs, column, common):
        def run(batches):
            for batch in batches:
                similar = []
                for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                    both, in_x, in_y = common(x, y)
                    similar.append(100 * both >= percent * (in_x + in_y - both))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(similar, pa.bool_()))

        values = sets.select("node", column)
        joined = gathered(pairs.join(values.toDF("a", "x"), "a"), most).join(values.toDF("b", "y"), "b").select("a", "b", "x", "y")
        return gathered(joined, most).mapInArrow(run, "a long, b long")

    return kept(kept(pairs, "sketch", common_at_most), "grams", common_grams)


def unjoined(meeting: DataFrame, labels: DataFrame, most: int, fewest: int = 2) -> DataFrame:
    """The nodes of keys of at least `fewest` nodes that lead to several labels, with their number and one of them, of the most frequent label."""
    weighed = labels.join(labels.groupBy("label").agg(F.count("*").alias("weight")), "label")
    placed = meeting.join(weighed, "node", "left").select("key", "node", "size", "weight", F.coalesce("label", "node").alias("label"))
    keys = placed.groupBy("key").agg(
        F.min("label").alias("low"),
        F.max("label").alias("high"),
        F.count("*").alias("n"),
        F.max(F.struct("weight", F.xxhash64("node").alias("order"), "node", "label")).alias("lead"),
    )
    return stored(placed.join(keys.where(f"low < high and n >= {fewest}").select("key", "n", "lead"), "key"), most)


def without_loners(meeting: DataFrame, sets: DataFrame, percent: int, most: int) -> DataFrame:
    """Rows (key, node, size) without the nodes that have too many n-grams to themselves to be similar to any other node here."""

    def run(batches):
        for batch in batches:
            grams = [np.frombuffer(v, np.int64) for v in batch.column(1).to_pylist()]
            nodes = np.repeat(batch.column(0).to_numpy(), [len(g) for g in grams])
            flat = np.concatenate([np.empty(0, np.int64), *grams])
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(flat)], names=["node", "gram"])

    nodes = stored(meeting.select("node", "size").distinct(), most)
    grams = joined_ids(sets.select("node", "grams"), nodes.select("node"), "node", "left_semi").mapInArrow(run, "node long, gram long")
    own = grams.groupBy("gram").agg(F.min("node").alias("node"), F.count("*").alias("n")).where("n = 1").groupBy("node").agg(F.count("*").alias("own"))
    alone = nodes.join(own, "node").where(F.col("own") * 100 > F.col("size") * (100 - percent)).select("node")
    return joined_ids(meeting.select("key", "node", "size"), stored(alone, most), "node", "left_anti")


def apart(x: str, y: str, percent: int) -> Column:
    """Nodes of different components, each pair once, whose sizes allow that they are similar."""
    a, b = F.col(f"{x}.size"), F.col(f"{y}.size")
    close = F.least(a, b) * 100 >= F.greatest(a, b) * percent
    return (F.col(f"{x}.node") < F.col(f"{y}.node")) & (F.col(f"{x}.label") != F.col(f"{y}.label")) & close


def differences(members: DataFrame, sets: DataFrame) -> DataFrame:
    """For rows (lead, node, size, label): common, the n-grams that node and lead share, and a row for each gram that just one of them has."""

    def run(batches):
        for batch in batches:
            x, lead = ([np.frombuffer(v, np.uint64) for v in batch.column(i).to_pylist()] for i in (4, 5))
            grams = [np.setxor1d(a, b, assume_unique=True) for a, b in zip(x, lead)]
            common = [(len(a) + len(b) - len(g)) // 2 for a, b, g in zip(x, lead, grams)]
            ends = np.cumsum([0, *map(len, grams)])
            flat = np.concatenate([np.empty(0, np.uint64), *grams]).view(np.int64)
            lists = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(flat)).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(4)), pa.array(common, pa.int64()), lists],
                names=["lead", "node", "size", "label", "common", "grams"],
            )

    values = sets.select("node", "grams")
    joined = members.join(values.toDF("node", "x"), "node").join(values.toDF("lead", "y"), "lead")
    found = joined.select("lead", "node", "size", "label", "x", "y").mapInArrow(
        run, "lead long, node long, size long, label long, common long, grams array<bigint>"
    )
    return found.select("lead", "node", "size", "label", "common", F.explode("grams").alias("gram"))


def rare_difference_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes that can be similar, by the rarest n-grams in which both differ from the same lead.

    Of two similar members (lead, node, size, label) either both are similar to the lead, with which each is paired,
    or they must share some of their differences from it. With each node's
    differences from the rarest to the most frequent, the first shared one stands early enough in both to leave room
    for all that they must share. So neither a common passage nor a large group of near copies brings all its nodes together.
    """
    rows = checkpointed(differences(members, sets))
    counts = rows.groupBy("lead", "gram").agg(F.count("*").alias("n"))
    order = Window.partitionBy("lead", "node").orderBy("n", "gram")
    ranked = rows.join(counts, ["lead", "gram"]).withColumn("place", F.row_number().over(order) - 1)
    early = ranked.where("n > 1").where(F.col("place") * percent <= F.col("size") * (100 - percent))
    early = checkpointed(early.withColumn("own", F.expr("size - common - place")))
    x, y = early.alias("x"), early.alias("y")
    room = F.least(F.col("x.own") + F.col("y.common"), F.col("y.own") + F.col("x.common"))
    enough = room * (100 + percent) >= percent * (F.col("x.size") + F.col("y.size"))
    same = (F.col("x.lead") == F.col("y.lead")) & (F.col("x.gram") == F.col("y.gram"))
    pairs = x.join(y, same & apart("x", "y", percent) & enough)
    led = members.where("lead != label").select(F.least("lead", "node").alias("a"), F.greatest("lead", "node").alias("b"))
    return pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).union(led).distinct()


def components(links: DataFrame, most: int, rounds: float = math.inf) -> DataFrame:
    """node and label, the smallest node that the links (a, b), at most `most`, lead to, for every linked node.

    After fewer rounds, links still lead from each node to its label, but a component may have several labels.
    """
    both = stored(links.union(links.select("b", "a")).toDF("node", "other"), 2 * most)
    labels = stored(both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("label")), most)
    while True:
        near = both.join(labels.toDF("other", "near"), "other").groupBy("node").agg(F.min("near").alias("near"))
        lower = labels.join(near, "node").select("node", F.least("label", "near").alias("new"), "label")
        onward = labels.toDF("new", "onward")  # follow the label's own label at once
        after = stored(lower.join(onward, "new").select("node", F.least("new", "onward").alias("new"), "label"), most)
        rounds -= 1
        done = rounds < 1 or after.where("new < label").isEmpty()
        labels = after.select("node", F.col("new").alias("label"))
        if done:
            return labels


def group_similar(
    docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest id that a document is linked with, directly or through others.

    Documents are linked when their sets of distinct n-grams of words have at least percent hundredths of
    their union in common. Equal sets are one node, so copies cost nothing further. A null or
    empty text, and one without words, has an empty set and no links. Null ids come after all others. Other columns aren't returned.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def keys(texts):
        sets = [ngram_set(t, n) for t in texts]
        return [*described(sets), [index_keys(s, percent).view(np.int64).tolist() if len(s) else [] for s in sets]]

    columns = {"n_shingles": "bigint", "node": "bigint"}
    indexed = add_text_columns(rows, "text", columns | {"keys": "array<bigint>"}, lambda: keys)
    index = indexed.select(F.explode("keys").alias("key"), "node", F.col("n_shingles").alias("size"))
    meeting = checkpointed(meeting_nodes(index))
    met_rows = meeting.count()
    meeting = gathered(meeting, met_rows)

    sizes = add_text_columns(rows, "text", columns, lambda: lambda texts: described([ngram_set(t, n) for t in texts]))
    known = checkpointed(sizes.select("doc_id", "n_shingles", "node"))
    first = known.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    met = stored(meeting.select("node").distinct().join(first, "node"), met_rows)
    texts = joined_ids(rows, met, "doc_id", "inner").select("node", "text").dropDuplicates(["node"])
    sets = stored(node_sets(texts, n), met_rows)

    def pair(x, y):
        return F.least(x, y).alias("a"), F.greatest(x, y).alias("b")

    tried = stored(meeting.where("node != first").select(*pair("first", "node")).distinct(), met_rows)
    links = stored(similar_pairs(tried, sets, percent, met_rows), met_rows)
    # The only pair of a key with two nodes has been compared. That no longer holds once nodes are left out below.
    left = unjoined(meeting.select("key", "node", "size"), components(links, met_rows, rounds=1), met_rows, fewest=3)
    # Another node of each key joins most of what its first one left; what then remains is compared in full.
    second = stored(left.where("label != lead.label").select(*pair("lead.node", "node")).distinct(), met_rows)
    links = stored(links.union(similar_pairs(second, sets, percent, met_rows)), 2 * met_rows)
    left = without_loners(left, sets, percent, met_rows)
    left = unjoined(left, components(links, 2 * met_rows, rounds=1), met_rows)
    x, y = left.where(F.col("n") <= SMALL_KEY).alias("x"), left.alias("y")
    few = x.join(y, (F.col("x.key") == F.col("y.key")) & apart("x", "y", percent)).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    members = left.where(F.col("n") > SMALL_KEY).select(F.col("lead.label").alias("lead"), "node", "size", "label").distinct()
    many = rare_difference_pairs(members, sets, percent)
    others = checkpointed(few.union(many).distinct().join(tried.union(second), ["a", "b"], "left_anti"))
    compared = others.count()
    labels = components(links.union(similar_pairs(others, sets, percent, compared)), 2 * met_rows + compared)
    grouped = first.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    lowest = grouped.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    result = known.join(grouped.join(lowest, "label").select("node", "component_id"), "node", "left")
    return result.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-grams of words, similarity 0.85 or more."""
    return group_similar(spark.read.parquet(f"{data_dir}/documents.parquet"), n=4, percent=85)
