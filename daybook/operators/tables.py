"""Table sinks: partition overwrite, keyed upsert and keyless append.

Plain Parquet folders stand in for the document collections the original
application wrote to. A day-partitioned folder is the daily collection; the
logical key (dt, mid) replaces the document id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the
    partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append without a key: every call adds new copies, nothing is replaced."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a partitioned folder with its declared schema, so partition
    columns keep their stored type (``dt`` stays a string)."""
    return spark.read.schema(schema).parquet(path)


def upserted(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The table after an upsert: stored rows whose key no incoming row has,
    unchanged (repeats included), plus every incoming row. An incoming row
    replaces all stored rows of its key whole. Keys compare null-safe, so a
    null key value is a key like any other."""
    incoming_keys = incoming.select(*[F.col(k).alias(f"_in_{k}") for k in keys]).distinct()
    same = None
    for k in keys:
        cond = F.col(k).eqNullSafe(F.col(f"_in_{k}"))
        same = cond if same is None else same & cond
    kept = stored.join(incoming_keys, on=same, how="left_anti")
    return kept.unionByName(incoming)


def upsert_partitions(spark: SparkSession, incoming: DataFrame, path: str, keys: Sequence[str],
                      partition_col: str, schema: str) -> None:
    """Merge ``incoming`` into the partitioned table at ``path`` by ``keys``.

    Only partitions that receive incoming rows are read and rewritten; all
    other partitions are untouched. ``incoming`` must already hold one row per
    key. Applying the same rows again, or none, changes nothing.
    """
    touched = incoming.select(partition_col).distinct()
    stored = read_or_empty(spark, path, schema).join(touched, on=partition_col, how="left_semi")
    result = upserted(stored, incoming.select(*stored.columns), keys)
    overwrite_partitions(result, path, [partition_col])


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty one with ``schema`` if nothing was
    written there yet."""
    try:
        return read_partitioned(spark, path, schema)
    except Exception as err:  # raised eagerly when the folder does not exist
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def read_folders(spark: SparkSession, path: str, schema: str, column: str, values: Sequence) -> DataFrame:
    """Rows of a partitioned table with one of ``values`` in its first partition
    column. Only those folders are listed and read, so the cost does not grow
    with the age of the table. Folders that do not exist hold no rows."""
    folders = ",".join(f"{column}={value}" for value in values)
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(f"{path}/{{{folders}}}")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
