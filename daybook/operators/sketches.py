"""Mergeable distinct-count sketches (HyperLogLog, Apache DataSketches).

A sketch per group is a small binary value; sketches of partial data
(per task, per day, per batch) union into the sketch of the whole, so
dashboards can store them and roll up any grouping without rescanning
events. Small groups are counted exactly by the sketch's list mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^14 buckets: about 0.8% relative standard error, 16 KiB per sketch at most.
LG_CONFIG_K = 14


def distinct_sketches(df: DataFrame, keys: Sequence[str], value: str, lg_k: int = LG_CONFIG_K) -> DataFrame:
    """One HLL sketch of distinct ``value`` per ``keys`` group."""
    return df.groupBy(*keys).agg(F.hll_sketch_agg(value, lg_k).alias("sketch"))


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union sketches to a coarser grouping."""
    return sketches.groupBy(*keys).agg(F.hll_union_agg("sketch").alias("sketch"))


def estimate(sketches: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    return sketches.select(*keys, F.hll_sketch_estimate("sketch").alias(name))
