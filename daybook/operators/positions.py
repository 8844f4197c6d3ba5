"""Topic positions: micro-batch ids, offset ranges, committed positions.

A consumer position is the first offset not yet processed (an exclusive end).
Positions live in an append-only table with one row per commit; the current
position of a (topic, group, partition) is the last write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.graph import landed

BATCH_SECONDS = 5


def batch_id(ts: F.Column, seconds: int = BATCH_SECONDS) -> F.Column:
    """Processing-time micro-batch of an ingest TIMESTAMP: floor(epoch seconds / 5)."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")


def offset_ranges(records: DataFrame, by: list[str]) -> DataFrame:
    """Per group: smallest offset, exclusive end and number of distinct offsets."""
    return records.groupBy(*by).agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count_distinct("offset").alias("records"),
    )


def latest_positions(positions: DataFrame) -> DataFrame:
    """Last write per (topic, group_id, partition): latest committed_at, then
    larger until_offset, then larger batch_id. A later commit with a lower
    offset still wins, as an overwrite would."""
    last = F.max(F.struct("committed_at", "until_offset", "batch_id")).alias("_last")
    return positions.groupBy("topic", "group_id", "partition").agg(last).select(
        "topic", "group_id", "partition",
        F.col("_last.until_offset").alias("until_offset"),
        F.col("_last.batch_id").alias("batch_id"),
        F.col("_last.committed_at").alias("committed_at"),
    )


def with_own_commits(positions: DataFrame, own: DataFrame) -> DataFrame:
    """Stored positions, replaced by a job's own commits wherever it has any."""
    key = ["topic", "group_id", "partition"]
    return positions.join(own.select(*key).distinct(), on=key, how="left_anti").select(*own.columns).unionByName(own)


def records_from_positions(records: DataFrame, positions: DataFrame, topic: str, group: str) -> DataFrame:
    """Records of ``topic`` at or after the group's position (inclusive start).

    A partition without a position starts at its first record. The start
    table holds one row per partition of the topic, a number set by the
    topic's configuration rather than by data volume, so it is broadcast:
    a shuffle join keyed by partition would send every record of a topic
    partition to one task.
    """
    start = (latest_positions(positions)
             .where((F.col("topic") == topic) & (F.col("group_id") == group))
             .select("partition", F.col("until_offset").alias("_start")))
    start = F.broadcast(start)
    return (records.where(F.col("topic") == topic)
            .join(start, on="partition", how="left")
            .where(F.col("_start").isNull() | (F.col("offset") >= F.col("_start")))
            .drop("_start"))


def one_per_position(records: DataFrame) -> DataFrame:
    """Rows of a landed log table, without further copies of a topic position.

    Copies are found from positions and row numbers alone and written out, so
    Spark knows their size. As long as they are few it sends them to the scan,
    and message texts stay where they were read.
    """
    rows = records.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    order = Window.partitionBy("topic", "partition", "offset").orderBy("_file", "_row")
    copies = (rows.select("_file", "_row", F.row_number().over(order).alias("_copy"))
              .where(F.col("_copy") > 1).select("_file", "_row"))
    return rows.join(landed(copies, "repeated-positions"), on=["_file", "_row"], how="left_anti").drop("_file", "_row")


def next_positions(records: DataFrame, topic: str, group: str) -> DataFrame:
    """Positions to commit after processing ``records``: one exclusive end per partition."""
    return records.groupBy("partition").agg((F.max("offset") + 1).alias("until_offset")).select(
        F.lit(topic).alias("topic"), F.lit(group).alias("group_id"), "partition", "until_offset")
