"""Approximate nearest neighbours by few stable projections and kd-trees.

Vectors are dealt into blocks at random. In each block they are projected to a
few dimensions by a fixed Gaussian matrix, which keeps distances up to a
chi-square factor, and a kd-tree holds the projections. A query visits the
leaves from the nearest one on and compares the original vectors there. It stops
once the chi-square test says that a vector nearer than the k-th found so far
would have shown up by now, with the wanted probability.
"""

from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from daybook.llm.vectors import unit, usable
from daybook.operators.graph import landed

DIMENSIONS = 8  # of the projection; even, for the closed form of the chi-square distribution
LEAF_ROWS = 128


def chi_square_limit(probability: float, dimensions: int = DIMENSIONS) -> float:
    """The value below which a chi-square variable falls with ``probability``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        half, term, above = (low + high) / 4, 1.0, 0.0
        for i in range(1, dimensions // 2 + 1):
            above += term
            term *= half / i
        low, high = ((low + high) / 2, high) if 1 - exp(-half) * above < probability else (low, (low + high) / 2)
    return high


def kd_leaves(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Halve the rows at the median of their widest dimension until they fit a leaf."""
    if len(rows) <= LEAF_ROWS:
        return [rows]
    widest = np.ptp(points[rows], axis=0).argmax()
    order = rows[np.argsort(points[rows, widest], kind="stable")]
    return kd_leaves(points, order[:len(order) // 2]) + kd_leaves(points, order[len(order) // 2:])


def search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int,
           limit: float) -> tuple[np.ndarray, np.ndarray]:
    """Row number (-1: none) and cosine of the k nearest vectors of each query, itself left out."""
    matrix = np.random.default_rng(7).standard_normal((vectors.shape[1], DIMENSIONS))
    points, asked = vectors @ matrix, queries @ matrix
    leaves = kd_leaves(points, np.arange(len(points)))
    low, high = (np.array([edge(points[leaf], axis=0) for leaf in leaves]) for edge in (np.min, np.max))
    distance = np.stack([(np.maximum(0, np.maximum(a - asked, asked - b)) ** 2).sum(axis=1) for a, b in zip(low, high)], 1)
    order = distance.argsort(axis=1, kind="stable")
    best = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), -1)
    for step in range(len(leaves)):
        leaf_of = order[:, step]
        nearest = distance[np.arange(len(queries)), leaf_of]
        # The squared distance of unit vectors is 2 - 2 cos; equal distances go on, for ties.
        going = np.flatnonzero(nearest <= limit * (2 - 2 * best[:, -1]) + 1e-9)
        if not len(going):
            break
        for leaf in np.unique(leaf_of[going]):
            asking, rows = going[leaf_of[going] == leaf], leaves[leaf]
            cosine = np.round(queries[asking] @ vectors[rows].T, 12)
            cosine[query_ids[asking][:, None] == ids[rows]] = -np.inf
            better = (cosine >= best[asking, -1:]).any(axis=1)
            asking, cosine = asking[better], cosine[better]
            scores = np.hstack([best[asking], cosine])
            places = np.hstack([found[asking], np.broadcast_to(rows, cosine.shape)])
            places[scores == -np.inf] = -1
            top = np.lexsort((ids[places], -scores), axis=-1)[:, :k]
            best[asking], found[asking] = np.take_along_axis(scores, top, 1), np.take_along_axis(places, top, 1)
    return found, best


def _cosine(a: str, b: str) -> Column:
    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda x, y: x + y)

    dot = total(F.zip_with(a, b, lambda x, y: x * y))
    return dot / (F.sqrt(total(F.transform(a, lambda x: x * x))) * F.sqrt(total(F.transform(b, lambda x: x * x))))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            probability: float = 0.97, block_rows: int = 8192) -> DataFrame:
    """(query_id, rank, id_col, score): the k vectors of largest cosine for each query.

    ``is_query`` picks the queries by column ``id``; all usable vectors (see
    ``usable``) are candidates for the queries of their length. Ties go to the smaller
    id; with fewer than k candidates, all are returned. Every block of vectors meets
    every block of queries, so a task holds two blocks, however large the table is.
    """
    rows = landed(usable(vectors, id_col, vector_col), "vectors")
    asked = rows.where(is_query)
    counts = rows.groupBy("length").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("blocks"),
                                        F.ceil(F.count_if(is_query) / block_rows).alias("query_blocks"))
    counts = landed(counts.where("query_blocks > 0"), "vector-lengths")

    def dealt(frame: DataFrame, own: str, other: str) -> GroupedData:
        blocks = (frame.join(counts, "length").withColumn(own, F.pmod(F.xxhash64("id"), F.col(own + "s")))
                  .withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other + "s") - 1))))
        # New columns on each side, as both stem from one table.
        return blocks.toDF(*blocks.columns).groupBy("length", "block", "query_block")

    limit = chi_square_limit(probability)

    def compare(own: pa.Table, queries: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("id", pa.int64())])
        if not len(own) or not len(queries):
            return schema.empty_table()
        ids, query_ids = own["id"].to_numpy(), queries["id"].to_numpy()
        found, _ = search(unit(own["vector"]), ids, unit(queries["vector"]), query_ids, k, limit)
        return pa.table([np.repeat(query_ids, k)[found.ravel() >= 0], ids[found[found >= 0]]], schema=schema)

    pairs = (dealt(rows, "block", "query_block").cogroup(dealt(asked, "query_block", "block"))
             .applyInArrow(compare, "query_id bigint, id bigint"))
    scored = (pairs.join(rows, "id").join(asked.select(F.col("id").alias("query_id"), F.col("vector").alias("asked")), "query_id")
              .select("query_id", "id", _cosine("asked", "vector").alias("score")))
    order = W.partitionBy("query_id").orderBy(F.desc(F.round("score", 12)), "id")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
