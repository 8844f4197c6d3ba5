"""Groups of near-equal vectors that carry the same label.

Spherical k-means assigns each vector to a cell. Two vectors whose cosine
reaches the threshold may lie on both sides of a border, but then one of them
lies near it; vectors that near to a border are guests in the cell beyond. So
every link joins a vector of a cell with another one or a guest there; guests are
not compared with each other. Large cells are compared block by block.
"""

from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrowtext import stars
from daybook.llm.vectors import unit, usable
from daybook.operators.graph import connected_components, landed

BLOCK_ROWS = 2048


def cell_centres(rows: DataFrame, n_rows: int, sample_rows: int = 50_000) -> np.ndarray:
    """Unit centres of spherical k-means, fitted on about ``sample_rows`` vectors of the
    most common length, chosen by a hash of the id."""
    length = rows.groupBy("length").count().orderBy(F.desc("count"), "length").first()
    share = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < ceil(1_000_000 * min(1.0, sample_rows / length["count"]))
    sample = rows.where(share & (F.col("length") == length["length"])).select(array_to_vector("vector").alias("features"))
    cells = max(round(sqrt(n_rows) / 50), 2)
    model = KMeans(k=cells, distanceMeasure="cosine", initMode="random", maxIter=8, seed=7).fit(sample)
    centres = np.array(model.clusterCenters())
    return centres / np.linalg.norm(centres, axis=1, keepdims=True)


def cells_of(vectors: np.ndarray, centres: np.ndarray, threshold: float) -> list[np.ndarray]:
    """The own cell of each vector, then the cells where it is a guest.

    Linked vectors are at most ``reach`` apart, so of two on either side of a
    border one is within half of that. This holds for any centres; vectors of another
    length than theirs are placed by the components that both have.
    """
    reach = sqrt(2 - 2 * threshold)
    shared = min(vectors.shape[1], centres.shape[1])
    near = vectors[:, :shared] @ centres[:, :shared].T
    own = near.argmax(axis=1)
    apart = np.linalg.norm(centres[own][:, None] - centres, axis=2)
    guest = (near.max(axis=1, keepdims=True) - near) <= apart * reach / 2 + 1e-9
    guest[np.arange(len(own)), own] = False
    return [np.append(cell, np.flatnonzero(row)) for cell, row in zip(own, guest)]


def links_of(vectors: np.ndarray, blocks: np.ndarray, cells: list[np.ndarray], cell: int, block: int, other: int,
             threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Linked rows of two blocks of a cell that are not found in an earlier cell too."""
    left, right = np.flatnonzero(blocks == block), np.flatnonzero(blocks == other)
    i, j = np.nonzero(vectors[left] @ vectors[right].T >= threshold)
    i, j = left[i], right[j]
    if block == other:
        i, j = i[i < j], j[i < j]
    own = np.array([row[0] for row in cells])
    inside = np.zeros((len(cells), max(map(max, cells)) + 1), bool)
    for row, found in enumerate(cells):
        inside[row, found] = True
    never = inside.shape[1]
    first = np.minimum(np.where(inside[j, own[i]], own[i], never), np.where(inside[i, own[j]], own[j], never))
    return i[first == cell], j[first == cell]


def near_vector_groups(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                       label_col: str = "label") -> DataFrame:
    """(id_col, n_links, component_id, kept) per input row.

    Vectors with equal labels and lengths are linked if their cosine is ``threshold``
    or more. ``component_id`` is the smallest id reachable, and only that row is
    kept. Vectors that cannot be compared (see ``usable``), or without a label,
    have no links and stay. Equal vectors are compared once and counted as often
    as they occur.
    """
    ids = vectors.select(F.col(id_col).alias("id"))
    known = usable(vectors, id_col, vector_col, F.col(label_col).alias("label")).where("label IS NOT NULL")
    known = landed(known.withColumn("hash", F.xxhash64("vector", "label")), "labelled-vectors")
    distinct = landed(known.groupBy("hash", "label", "length", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")),
                      "distinct-vectors")
    n_rows = distinct.count()
    if not n_rows:
        return ids.select(F.col("id").alias(id_col), F.lit(0).cast("bigint").alias("n_links"),
                          F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    centres = cell_centres(distinct, n_rows)

    @F.arrow_udf("array<int>")
    def cells(column: pa.Array) -> pa.Array:
        lengths, found = column.value_lengths().to_numpy(), np.empty(len(column), object)
        for length in np.unique(lengths):
            alike = np.flatnonzero(lengths == length)
            for row, placed in zip(alike, cells_of(unit(pa.chunked_array([column.take(pa.array(alike))])), centres, threshold)):
                found[row] = placed
        return pa.array(found, pa.list_(pa.int32()))

    cell = ["label", "length", "cell"]
    placed = landed(distinct.withColumn("cells", cells("vector")), "cells")
    placed = placed.select("*", F.posexplode("cells").alias("place", "cell")).withColumn("guest", F.col("place") > 0)
    counts = placed.groupBy(cell).agg(*(F.ceil(F.count_if(one) / BLOCK_ROWS).cast("int").alias(name)
                                        for name, one in [("homes", ~F.col("guest")), ("guests", F.col("guest"))]))
    # The cell's own vectors fill the first blocks and meet all blocks; guests meet only those first ones.
    number = F.xxhash64("id")
    dealt = (placed.join(landed(counts.where("homes > 0"), "cell-sizes"), cell)
             .withColumn("own", F.when(F.col("guest"), F.col("homes") + F.pmod(number, F.col("guests")))
                         .otherwise(F.pmod(number, F.col("homes"))).cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("homes") - 1 + F.when(F.col("guest"), 0).otherwise(F.col("guests")))))
             .withColumn("block", F.least("own", "with")).withColumn("other", F.greatest("own", "with")))

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        cell, block, other = (value.as_py() for value in key[2:])
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        i, j = links_of(unit(rows["vector"]), rows["own"].to_numpy(), [x.values.to_numpy() for x in rows["cells"].combine_chunks()],
                        cell, block, other, threshold)
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        linked = links > 0
        return pa.table({"id": ids[linked], "toward": ids[stars(i, j, len(ids))][linked],
                         "links": links[linked].astype(np.int64)})

    found = landed(dealt.select(*cell, "block", "other", "id", "copies", "own", "cells", "vector")
                   .groupBy(*cell, "block", "other")
                   .applyInArrow(compare, "id bigint, toward bigint, links bigint"), "vector-links")
    reached = connected_components(found, "id", "toward")
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = (distinct.join(linked, "id", "left").join(reached.withColumnRenamed("node", "id"), "id", "left")
              .select("hash", "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    members = known.join(groups, ["hash", "label", "vector"]).select("id", "n_links", "component_id")
    return (ids.join(members, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"),
                    F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")))
