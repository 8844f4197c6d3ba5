"""First row per key as a mergeable aggregate.

The winner of a key is the row with the smallest ordering tuple. Taking
``min(struct(order..., payload...))`` per key is associative and commutative,
so Spark aggregates partially on the map side before the shuffle: a device
that sends a large share of all records collapses to one row per task, and
merging batch results by the same rule gives the batch answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """One row per ``keys``: order and payload columns of the smallest row by ``order``."""
    first = F.min(F.struct(*[F.col(c) for c in [*order, *payload]])).alias("_first")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col("_first")[c].alias(c) for c in [*order, *payload]])


def not_seen(df: DataFrame, seen: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``seen`` (left anti join)."""
    return df.join(seen.select(*keys), on=list(keys), how="left_anti")
