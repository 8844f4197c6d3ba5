"""Toxicity scores: a linear classifier on character n-grams of whole texts.

Every n-gram that a text contains counts once. Its feature value is the naive
Bayes log-count ratio: how much likelier toxic texts are to contain it than
clean ones. Logistic regression then weighs these features. N-grams are hashed
into a fixed number of buckets, and only the most telling ones are kept, so the
model has a fixed size whatever the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrowtext import code_points, slices, string_values

SIZES = (3, 4, 5)
BUCKET_BITS = 18
SLICE_CHARS = 1_000_000
# Odd multipliers, one per place in an n-gram.
FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32)


@dataclass(frozen=True)
class ToxicityModel:
    slots: np.ndarray  # feature number of each bucket, -1 if it has none
    weights: np.ndarray  # by feature number: log-count ratio times learned weight
    bias: float


def gram_buckets(points: np.ndarray) -> np.ndarray:
    """The bucket of every n-gram, in any order, repeats included."""
    found = []
    for size in SIZES:
        count = len(points) - size + 1
        if count > 0:
            mixed = np.full(count, size, np.uint32)
            for place in range(size):
                mixed += points[place:place + count] * FACTORS[place]
            mixed ^= mixed >> np.uint32(15)
            found.append((mixed * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def features(text: str, slots: np.ndarray) -> np.ndarray:
    """Numbers of the features that occur in the whole text."""
    found = []
    for part in slices(code_points(text.lower()), SLICE_CHARS, max(SIZES) - 1):
        hits = slots[gram_buckets(part)]
        found.append(np.unique(hits[hits >= 0]))
    return np.unique(np.concatenate(found))


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    every = np.arange(1 << BUCKET_BITS, dtype=np.int32)
    counts = np.zeros((2, len(every)), np.int64)
    for batch in batches:
        for text, label in zip(string_values(batch.column(0)), batch.column(1).to_pylist()):
            counts[label, features(text, every)] += 1
    used = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[1, used]), pa.array(counts[0, used])],
                                     ["bucket", "toxic", "clean"])


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", max_features: int = 4096,
        iterations: int = 40) -> ToxicityModel:
    """Learn from rows with a label of 0 or 1; other rows are left out.

    With one label only, or no rows, every text gets that label's share.
    """
    rows = (labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
            .where("label IN (0, 1)").persist())
    totals = {label: n for label, n in rows.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    empty = np.full(1 << BUCKET_BITS, -1, np.int16)
    if not toxic or not clean:
        rows.unpersist()
        return ToxicityModel(empty, np.zeros(1), float(np.log((toxic + 0.1) / (clean + 1))))
    table = (rows.mapInArrow(_gram_counts, "bucket bigint, toxic bigint, clean bigint")
             .groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toPandas())
    with_toxic, with_clean = table["toxic"].to_numpy() + 1.0, table["clean"].to_numpy() + 1.0
    ratio = np.log(with_toxic / (toxic + 2)) - np.log(with_clean / (clean + 2))
    telling = np.abs(ratio) / np.sqrt(1 / with_toxic + 1 / with_clean)
    kept = np.lexsort((table["bucket"], -telling))[:max_features]
    ratio, slots = ratio[kept], empty.copy()
    slots[table["bucket"].to_numpy()[kept]] = np.arange(len(kept))

    @F.udf(VectorUDT())
    def scaled(text: str):
        found = features(text or "", slots)
        return Vectors.sparse(len(ratio), found, ratio[found])

    model = LogisticRegression(regParam=0.001, maxIter=iterations, standardization=False).fit(
        rows.select("label", scaled("text").alias("features")))
    rows.unpersist()
    return ToxicityModel(slots, model.coefficients.toArray() * ratio, float(model.intercept))


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Score of a text column from 0 to 1; null counts as an empty text."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        sums = [model.weights[features(value, model.slots)].sum() for value in string_values(texts)]
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, float) + model.bias, -500, 500))))

    return score(text)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """(text, toxic): texts of about ``max_rows`` labelled documents, chosen by a hash of the id.

    The sample of ids is small by construction, so it is sent to the texts.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic")
    share = min(1.0, max_rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
