"""Text quality: logistic regression on hashed word n-grams.

Words and runs of marks are tokens; every token and every pair of neighbours is
hashed into one of a fixed number of weights. The weights are learned one text at a
time by the follow-the-regularised-leader rule, which keeps most of them at zero. A
score is the sparse dot product of a text's n-grams with the weights.

A null text counts as empty and gets the score that the model gives without any
n-gram. Repeated rows count as often as they occur.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrowtext import code_points, string_values

BUCKET_BITS = 20
SLICE_CHARS = 1_000_000
SHARD_ROWS = 5_000
# Step size and its offset, then the strength of the two penalties.
ALPHA, BETA, L1, L2 = 5.0, 1.0, 0.01, 0.0
SPACE, WORD, MARK = 0, 1, 2
# Letters of the higher planes are rare; they all count as parts of words.
KINDS = np.array([SPACE if chr(i).isspace() else WORD if chr(i).isalnum() else MARK for i in range(1 << 16)], np.uint8)
PLACES = (np.random.default_rng(5).integers(0, 1 << 31, 64) * 2 + 1).astype(np.uint32)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float


def token_hashes(text: str) -> np.ndarray:
    """A hash of each token of the whole text, in order. A long text is read in
    slices; one that would cut a token ends before it."""
    points, found, start = code_points(text), [], 0
    while start < len(points):
        part = points[start:start + SLICE_CHARS]
        kinds = KINDS[np.minimum(part, 0xFFFF)]
        kinds[part > 0xFFFF] = WORD
        firsts = np.append(0, np.flatnonzero(kinds[1:] != kinds[:-1]) + 1)
        stop = len(part)
        if start + stop < len(points) and len(firsts) > 1:
            stop, firsts = firsts[-1], firsts[:-1]
        place = np.arange(stop) - np.repeat(firsts, np.diff(np.append(firsts, stop)))
        sums = np.add.reduceat(part[:stop] * PLACES[place % len(PLACES)], firsts, dtype=np.uint32)
        found.append(sums[kinds[firsts] != SPACE])
        start += stop
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's n-grams, and their values: damped counts, scaled to length one."""
    words = token_hashes(text)
    pairs = words[:-1] * np.uint32(0x9E3779B1) + words[1:] * np.uint32(0x85EBCA77)
    mixed = np.concatenate([words, pairs])
    mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
    mixed = (mixed ^ mixed >> np.uint32(12)) * np.uint32(0x297A2D39)
    buckets, counts = np.unique(mixed >> np.uint32(32 - BUCKET_BITS), return_counts=True)
    values = np.log1p(counts)
    return buckets, values / max(np.sqrt(np.square(values).sum()), 1e-9)


def probability(logit):
    return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))


def _learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weights learned from (text, label) rows in their order; the last one is the bias."""
    size = (1 << BUCKET_BITS) + 1
    sums, squares = np.zeros(size), np.zeros(size)

    def weights(at):
        pull = np.sign(sums[at]) * L1 - sums[at]
        return np.where(np.abs(sums[at]) > L1, pull / ((BETA + np.sqrt(squares[at])) / ALPHA + L2), 0.0)

    rows = 0
    for batch in batches:
        for text, label in zip(string_values(batch.column(0)), batch.column(1).to_pylist()):
            buckets, values = features(text)
            at, values = np.append(buckets, size - 1), np.append(values, 1.0)
            now = weights(at)
            slope = (probability(now @ values) - label) * values
            after = squares[at] + slope * slope
            sums[at] += slope - (np.sqrt(after) - np.sqrt(squares[at])) / ALPHA * now
            squares[at] = after
            rows += 1
    if rows:
        final = weights(np.arange(size))
        used = np.union1d(np.flatnonzero(final), [size - 1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(final[used])], ["bucket", "weight"])


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", passes: int = 5) -> QualityModel:
    """Learn from rows with a label of 0 or 1; other rows are left out.

    Rows are dealt into shards of about ``SHARD_ROWS``, each learns on its own, and
    their weights are averaged. A shard reads its rows ``passes`` times, each time in
    another fixed order. With one label only, or no rows, every text gets that label's
    share. The model has a fixed size, so it can be sent to every task.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).where("label IN (0, 1)")
    totals = {label: n for label, n in rows.groupBy("label").count().collect()}
    good, bad = totals.get(1, 0), totals.get(0, 0)
    weights = np.zeros((1 << BUCKET_BITS) + 1)
    if not good or not bad:
        return QualityModel(weights[:-1], float(np.log((good + 0.5) / (bad + 0.5))))
    shards = -(-(good + bad) // SHARD_ROWS)
    turns = rows.select("*", F.explode(F.sequence(F.lit(1), F.lit(passes))).alias("turn"))
    dealt = turns.repartitionById(shards, F.pmod(F.xxhash64("text"), F.lit(shards)).cast("int"))
    ordered = dealt.sortWithinPartitions("turn", F.xxhash64("text", "turn"), "label").select("text", "label")
    learned = ordered.mapInArrow(_learned, "bucket bigint, weight double")
    table = learned.groupBy("bucket").agg(F.sum("weight").alias("weight")).toPandas()
    weights[table["bucket"].to_numpy()] = table["weight"].to_numpy() / shards
    return QualityModel(weights[:-1], float(weights[-1]))


def quality(text: Column | str, model: QualityModel) -> Column:
    """Score of a text column from 0 to 1, higher for good texts."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = (features(value) for value in string_values(texts))
        return pa.array(probability(np.array([model.weights[at] @ values for at, values in found], float) + model.bias))

    return score(text)


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str = "quality", max_rows: int = 10_000) -> DataFrame:
    """(text, label) of about ``max_rows`` labelled documents, chosen by a hash of the id.

    The ids are few by construction, so they are sent to the texts.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label_col).isNotNull()).select("doc_id", label_col)
    share = min(1.0, max_rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", label_col)
