"""Pseudo-likelihood of documents under a small network that sees both sides of each character.

Every byte of a text's characters is predicted from the bytes on either side, across the spaces between words; the sum of the
logarithms of these probabilities scores the text. Bytes keep all scripts apart. The network is trained on all
documents: in each round every partition trains from the same weights, and Spark averages what they arrive at.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.llm.batches import add_text_columns, text_parts

SIDE, HIDDEN = 6, 24
#: A byte is predicted in two halves, the second one with the first one known, so that there are just 16 outcomes.
HALVES = 16
SPACE = 32
#: Where the bytes around a byte are.
OFFSETS = [*range(-SIDE, 0), *range(1, SIDE + 1)]
#: So many rows of one byte value are summed at first.
GROUP = 16
SHAPES = [(2 * SIDE + 1, 256, HIDDEN), (HIDDEN,), (HALVES, HIDDEN), (HALVES,)]
CUTS = np.cumsum([int(np.prod(s)) for s in SHAPES])


def unpack(weights: np.ndarray) -> list[np.ndarray]:
    return [w.reshape(s) for w, s in zip(np.split(weights, CUTS[:-1]), SHAPES)]


def first_weights() -> np.ndarray:
    return (np.random.default_rng(0).standard_normal(CUTS[-1]) * 0.1).astype(np.float32)


class Around(NamedTuple):
    """Bytes to predict: their places in a line of bytes that holds their surroundings."""

    line: np.ndarray
    place: np.ndarray

    def parts(self, halves: np.ndarray, at_once: int) -> Iterator[tuple[slice, Around, np.ndarray]]:
        """The bytes in parts of at_once halves: which halves these are, the bytes and the halves' values."""
        for start in range(0, len(halves), at_once):
            part = slice(start, min(start + at_once, len(halves)))
            yield part, Around(self.line, self.place[start // 2 : part.stop // 2]), halves[part]


def windows(texts: list[str]) -> tuple[Around, np.ndarray, np.ndarray]:
    """The bytes outside white space with those around them, and for each half of such a byte its value and its text's position."""
    data = [" ".join(t.split()).encode("utf-8", "replace") for t in texts]
    line = np.frombuffer(bytes(SIDE) + b"".join(d + bytes(SIDE) for d in data), np.uint8).astype(np.intp)
    text = np.arange(len(data)).repeat(list(map(len, data)))
    place = np.arange(len(text)) + (text + 1) * SIDE
    shown = line[place] != SPACE
    text, place = text[shown], place[shown]
    own = line[place]
    return Around(line, place), np.stack([own >> 4, own & 15], axis=1).ravel(), text.repeat(2)


def surroundings(seen: Sequence[np.ndarray], around: Around, offsets: Sequence[int] = OFFSETS) -> np.ndarray:
    """Sum of the weights of the bytes around each byte."""
    total = 0
    for weights, d in zip(seen, offsets):
        total += weights.take(around.line.take(around.place + d), axis=0)
    return total


def outcomes(weights: list[np.ndarray], around: Around, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hidden values of every half, and the scores of its outcomes, whose exponentials are in proportion to their probabilities.

    Both halves of a byte have the same surroundings, so tanh(x + y) is found from exp(2x), which they share, and exp(2y).
    """
    seen, bias, out, prior = weights
    shared = np.exp(2 * np.clip(total, -40, 40))
    known = np.exp(2 * np.clip(seen[-1][: HALVES + 1] + bias, -40, 40))
    hidden = np.empty((len(total), 2, HIDDEN), total.dtype)
    with np.errstate(over="ignore"):  # infinity becomes 1 below
        np.multiply(shared, known[0], out=hidden[:, 0])
        np.multiply(shared, known[1:].take(around.line.take(around.place) >> 4, axis=0), out=hidden[:, 1])
    hidden += 1
    np.divide(-2, hidden, out=hidden)
    hidden += 1
    hidden = hidden.reshape(-1, HIDDEN)
    scores = hidden @ out.T
    scores += prior
    if (np.abs(out).sum(axis=1) + np.abs(prior)).max() > 80:  # else no exponential can overflow
        scores -= scores.max(axis=1, keepdims=True)
    return hidden, scores


def forward(weights: list[np.ndarray], around: Around) -> tuple[np.ndarray, np.ndarray]:
    """Hidden values and log-probabilities of every outcome."""
    hidden, scores = outcomes(weights, around, surroundings(weights[0], around))
    return hidden, scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def byte_sums(around: Around, back: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The byte values around these bytes; and for each offset and value the sum of back over the bytes with this value there."""
    low, high = around.place[0] - SIDE, around.place[-1] + SIDE + 1
    spread = np.zeros((high - low + 4 * SIDE + 1, HIDDEN), back.dtype)
    spread[around.place - low + SIDE] = back
    # Row i holds what the bytes from SIDE before to SIDE after place low + i send back; the last row is empty.
    rows = np.lib.stride_tricks.sliding_window_view(spread.ravel(), (2 * SIDE + 1) * HIDDEN)[::HIDDEN]
    line = around.line[low:high].astype(np.uint8)
    counts = np.bincount(line, minlength=256)
    values = np.flatnonzero(counts)
    # Each value's rows are filled up with empty ones to whole groups, which are summed first.
    groups = -(-counts[values] // GROUP)
    starts = np.cumsum(groups) - groups
    order = np.full(groups.sum() * GROUP, len(rows) - 1)
    gaps = starts * GROUP - (np.cumsum(counts[values]) - counts[values])
    order[np.arange(len(line)) + gaps.repeat(counts[values])] = np.argsort(line, kind="stable")
    sums = (np.ones((1, GROUP), back.dtype) @ rows[order].reshape(-1, GROUP, rows.shape[1]))[:, 0]
    member = np.arange(len(values))[:, None] == np.arange(len(values)).repeat(groups)
    sums = (member.astype(back.dtype) @ sums).reshape(len(values), -1, HIDDEN)
    return values, sums[:, [SIDE - d for d in OFFSETS]].transpose(1, 0, 2)


def gradient(weights: list[np.ndarray], around: Around, symbols: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Gradient of the mean loss, each half weighted by its share."""
    hidden, error = outcomes(weights, around, surroundings(weights[0], around))
    np.exp(error, out=error)
    error *= (share / (error @ np.ones(HALVES, error.dtype)))[:, None]
    error.ravel()[np.arange(len(symbols)) * HALVES + symbols] -= share
    back = error @ weights[2]
    out = error.T @ hidden
    hidden *= hidden
    np.subtract(1, hidden, out=hidden)
    back *= hidden
    first, second = back[::2], back[1::2]
    seen = np.zeros_like(weights[0])
    values, sums = byte_sums(around, first + second)
    seen[:-1, values] = sums
    seen[-1][0] = np.ones(len(first), back.dtype) @ first
    known = np.zeros((len(second), HALVES), back.dtype)
    known.ravel()[np.arange(len(second)) * HALVES + symbols[::2]] = 1
    seen[-1][1 : HALVES + 1] = known.T @ second
    return np.concatenate([seen.ravel(), seen[-1].sum(axis=0), out.ravel(), np.ones(len(error), error.dtype) @ error])


class Trainer:
    """Adam over texts as they come."""

    def __init__(self, weights: np.ndarray, rate: float = 0.01):
        self.weights, self.mean, self.square = weights.copy(), np.zeros_like(weights), np.zeros_like(weights)
        self.rate, self.step, self.seen = rate, 0, 0

    def learn(self, texts: list[str], at_once: int = 4096) -> None:
        around, halves, _ = windows(texts)
        for _, part, symbols in around.parts(halves, at_once):
            n = len(symbols)
            g = gradient(unpack(self.weights), part, symbols, np.full(n, 1 / n, np.float32))
            self.step += 1
            self.seen += n
            # mean and square are sums of the gradients and their squares that fade; their scale is put right in the end.
            self.mean *= 0.9
            self.mean += g
            self.square *= 0.99
            g *= g
            self.square += g
            scale = math.sqrt(0.01 / (1 - 0.99**self.step))
            size = np.sqrt(self.square, out=g)
            size += 1e-6 / scale
            np.divide(self.mean, size, out=size)
            size *= self.rate * 0.1 / (1 - 0.9**self.step) / scale
            self.weights -= size


def fit_network(docs: DataFrame, text_col: str = "text", rounds: int = 3) -> np.ndarray:
    """The weights. Each text of the corpus is trained on in one of the rounds."""
    spark = docs.sparkSession
    weights = first_weights()
    for number in range(rounds):
        shared = spark.sparkContext.broadcast(weights)

        def run(batches):
            trainer = Trainer(shared.value)
            for _, texts in text_parts(batches, 0):
                trainer.learn(texts)
            if trainer.seen:
                found = [pa.array([trainer.weights.astype(np.float64).tolist()]), pa.array([trainer.seen])]
                yield pa.RecordBatch.from_arrays(found, names=["weights", "seen"])

        part = docs.select(text_col).where(F.pmod(F.xxhash64(text_col), F.lit(rounds)) == number)
        trained = part.mapInArrow(run, "weights array<double>, seen long")
        averaged = (
            trained.select(F.posexplode("weights").alias("i", "w"), "seen")
            .groupBy("i")
            .agg((F.sum(F.col("w") * F.col("seen")) / F.sum("seen")).alias("w"))
            .toArrow()
        )
        if averaged.num_rows:
            weights = averaged.sort_by("i")["w"].to_numpy().astype(np.float32)
    return weights


def scorer(weights: np.ndarray) -> Callable[[list[str]], list[float]]:
    """A function that gives the summed log-probability of each text's characters, given those around them."""
    layers = unpack(weights)
    # Neighbours are looked up together, by both their bytes.
    pairs = [(x[:, None] + y).reshape(-1, HIDDEN) for x, y in zip(layers[0][:-1:2], layers[0][1:-1:2])]

    def score(texts):
        around, halves, text = windows(texts)
        both = Around((around.line[:-1] << 8) + around.line[1:], around.place)
        found = np.empty(len(halves))
        for (which, part, symbols), (_, near, _) in zip(around.parts(halves, 4096), both.parts(halves, 4096)):
            _, scores = outcomes(layers, part, surroundings(pairs, near, OFFSETS[::2]))
            own = scores.ravel().take(np.arange(len(symbols)) * HALVES + symbols)
            found[which] = own - np.log(np.exp(scores, out=scores) @ np.ones(HALVES, scores.dtype))
        return np.bincount(text, weights=found, minlength=len(texts)).tolist()

    return score


def text_scores(texts: list[str], weights: np.ndarray) -> list[float]:
    """Summed log-probability of each text's characters, given those around them."""
    return scorer(weights)(texts)


def score_documents(docs: DataFrame, text_col: str = "text", rounds: int = 3) -> DataFrame:
    """docs with n_symbols, log_likelihood and mean_log_likelihood, by a network trained on these same docs.

    n_symbols counts the characters outside white space, all of which are predicted. A text without any scores 0, with a null mean.
    Input columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_network(docs, text_col, rounds))

    def prepare():
        total_scores = scorer(shared.value)

        def score(texts):
            sizes = [sum(map(len, t.split())) for t in texts]
            totals = total_scores(texts)
            return [sizes, totals, [total / n if n else None for n, total in zip(sizes, totals)]]

        return score

    columns = {"n_symbols": "bigint", "log_likelihood": "double", "mean_log_likelihood": "double"}
    return add_text_columns(docs, text_col, columns, prepare)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is to a network trained on all of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return score_documents(docs).drop("text")
