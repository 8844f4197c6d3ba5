"""Connected components as DataFrame joins, by alternating star contractions.

Edges are kept as (node, toward) with ``toward < node``. Each pass links every
node's larger neighbours to its smallest neighbour (large star), then its
smaller neighbours to the smallest of them (small star). Every component ends
as one star around its smallest node. The number of passes grows with the
logarithm of the longest chain, so long chains resolve; there is no limit on
passes. Each pass is written to the shared checkpoint folder, which cuts
lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.session import run_folder


def frozen(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once and cut its lineage with a reliable checkpoint.

    Persisting first makes the checkpoint write read the cached rows instead
    of computing the plan a second time.
    """
    df = df.persist()
    cut = df.checkpoint(eager=True)
    df.unpersist()
    return cut


def landed(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _linked_to_smallest(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    return (edges.join(smallest, on="node").where(F.col("toward") != F.col("smallest"))
            .select(F.col("toward").alias("node"), F.col("smallest").alias("toward")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("toward").alias("node"), F.col("node").alias("toward")))
    smallest = both.groupBy("node").agg(F.min("toward").alias("smallest"))
    smallest = smallest.select("node", F.least("node", "smallest").alias("smallest"))
    larger = edges.select(F.col("toward").alias("node"), F.col("node").alias("toward"))
    return _linked_to_smallest(larger, smallest).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("node").agg(F.min("toward").alias("smallest"))
    return (_linked_to_smallest(edges, smallest)
            .unionByName(smallest.select("node", F.col("smallest").alias("toward"))).distinct())


def _mark(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "toward").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame, left: str = "node", right: str = "toward") -> DataFrame:
    """(node, component): every node of ``edges`` with the smallest node it reaches.

    Edges with a null end are ignored; an edge from a node to itself only
    makes the node appear. Repeated edges change nothing.
    """
    pairs = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    loops = pairs.where("a = b").select(F.col("a").alias("node"))
    stars = landed(pairs.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("toward"))
                   .distinct(), "edges")
    mark, seen = _mark(stars), None
    while mark != seen:
        stars = landed(_small_star(_large_star(stars)), "stars")
        mark, seen = _mark(stars), mark
    roots = stars.select(F.col("toward").alias("node")).unionByName(loops).distinct()
    alone = roots.join(stars.select("node"), on="node", how="left_anti")
    return (stars.select("node", F.col("toward").alias("component"))
            .unionByName(alone.select("node", F.col("node").alias("component"))))


def min_label_components(links: DataFrame, nodes: DataFrame, left: str = "mid", right: str = "uid") -> DataFrame:
    """(node, label) for every distinct ``left`` of ``nodes``.

    ``links`` holds (left, right) pairs; two left nodes that share a right
    node belong together. The label is the smallest left node of the
    component; unlinked nodes keep their own id.
    """
    first = links.groupBy(right).agg(F.min(left).alias("toward"))
    edges = links.join(first, on=right).select(F.col(left).alias("node"), "toward")
    found = connected_components(edges)
    own = nodes.select(F.col(left).alias("node")).distinct()
    return own.join(found, on="node", how="left").select("node", F.coalesce("component", "node").alias("label"))
