"""Approximate distinct active devices from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.operators.sketches import distinct_sketches, estimate, merge_sketches
from daybook.plans.common import entries


def device_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketches of active devices per (dt, ar, ch): the stored grain."""
    return distinct_sketches(entries(spark, tables_dir, distinct=False), ["dt", "ar", "ch"], "mid")


def approx_dau_by_area_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimate(device_sketches(spark, tables_dir), ["dt", "ar", "ch"], "approx_devices")


def approx_dau_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day estimates rolled up from the (dt, ar, ch) sketches, as a dashboard
    would from stored sketches."""
    return estimate(merge_sketches(device_sketches(spark, tables_dir), ["dt"]), ["dt"], "approx_devices")
