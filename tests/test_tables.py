"""Upsert, append and incremental runs against real folders."""

from __future__ import annotations

import os

from daybook.operators.tables import append_rows, overwrite_partitions, read_partitioned, upsert_partitions

SCHEMA = "k STRING, v BIGINT, dt STRING"


def _table(spark, path):
    return sorted((r["dt"], r["k"], r["v"]) for r in read_partitioned(spark, path, SCHEMA).collect())


def test_upsert_replaces_keys_and_only_touched_days(spark, tmp_path):
    path = str(tmp_path / "t")
    stored_rows = spark.createDataFrame([("a", 1, "d1"), ("b", 1, "d1"), ("a", 1, "d2")], SCHEMA)
    overwrite_partitions(stored_rows, path, ["dt"])
    d2 = os.path.join(path, "dt=d2")
    before = sorted(os.listdir(d2))
    incoming = spark.createDataFrame([("a", 3, "d1"), ("c", 1, "d1")], SCHEMA)
    upsert_partitions(spark, incoming, path, ["dt", "k"], "dt", SCHEMA)
    want = [("d1", "a", 3), ("d1", "b", 1), ("d1", "c", 1), ("d2", "a", 1)]
    assert _table(spark, path) == want
    assert sorted(os.listdir(d2)) == before
    upsert_partitions(spark, incoming, path, ["dt", "k"], "dt", SCHEMA)
    assert _table(spark, path) == want
    upsert_partitions(spark, spark.createDataFrame([], SCHEMA), path, ["dt", "k"], "dt", SCHEMA)
    assert _table(spark, path) == want


def test_append_adds_copies(spark, tmp_path):
    path = str(tmp_path / "docs")
    rows = spark.createDataFrame([("1", "x"), ("1", None)], "id STRING, movie_name STRING")
    append_rows(rows, path)
    append_rows(rows, path)
    assert spark.read.parquet(path).count() == 4
