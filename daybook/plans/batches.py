"""Per micro-batch counters over ingest time, and the ingest-day index.

A record's batch is its 5-second processing-time slot. These reports replay
what a 5-second streaming job would have emitted, from the landed records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.timefmt import utc_day
from daybook.operators.positions import BATCH_SECONDS, batch_id
from daybook.operators.tables import overwrite_partitions
from daybook.plans.common import parsed_log, shared
from daybook.plans.sql import with_parsed
from daybook.session import run_folder
from daybook.operators.events import with_day_hour

INDEX_COLUMNS = ["index_day", "mid", "uid", "ar", "ch", "vc", "dt", "hr", "ts"]
INDEX_SCHEMA = "mid STRING, uid STRING, ar STRING, ch STRING, vc STRING, dt STRING, hr STRING, ts BIGINT, index_day STRING"


def _records_with_batch(spark: SparkSession, tables_dir: str, distinct: bool = True) -> DataFrame:
    rows = parsed_log(spark, tables_dir, distinct=distinct).withColumn("batch_id", batch_id(F.col("ingest_ts")))
    return with_day_hour(rows)


def _first_batch_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest batch of each (dt, mid) among its session entries."""
    rows = _records_with_batch(spark, tables_dir, distinct=False).where(F.col("ok") & F.col("is_entry"))
    return rows.groupBy("dt", "mid").agg(F.min("batch_id").alias("batch_id"))


def _all_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches holding any record of the log topic; reads only topic and time."""
    from daybook.sources.tables import LOG_TOPIC, read_log_records

    rows = read_log_records(spark, tables_dir).where(F.col("topic") == LOG_TOPIC)
    return rows.select(batch_id(F.col("timestamp")).alias("batch_id")).distinct()


def entries_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session entries per 5-second batch before device dedup; every batch
    holding a record of the log topic appears, with 0 if it had no entry."""
    rows = _records_with_batch(spark, tables_dir)
    is_entry = (F.col("ok") & F.col("is_entry")).cast("int")
    return rows.groupBy("batch_id").agg(F.sum(is_entry).cast("bigint").alias("entries"))


ENTRIES_PER_BATCH_SQL = with_parsed("""
SELECT CAST(floor(epoch_us(ingest_ts) / 5000000) AS BIGINT) AS batch_id,
       count(*) FILTER (WHERE reason IS NULL AND is_entry) AS entries
FROM parsed GROUP BY 1
""")


def new_devices_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, the (dt, mid) keys seen for the first time (no expiry)."""
    new = _first_batch_per_key(spark, tables_dir).groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    return (_all_batches(spark, tables_dir).join(new, on="batch_id", how="left")
            .select("batch_id", F.coalesce(F.col("n"), F.lit(0)).alias("new_devices")))


NEW_DEVICES_PER_BATCH_SQL = with_parsed("""
, batches AS (SELECT DISTINCT CAST(floor(epoch_us(ingest_ts) / 5000000) AS BIGINT) AS batch_id FROM parsed),
firsts AS (SELECT dt, mid, min(CAST(floor(epoch_us(ingest_ts) / 5000000) AS BIGINT)) AS batch_id FROM entries GROUP BY dt, mid)
SELECT b.batch_id, (SELECT count(*) FROM firsts f WHERE f.batch_id = b.batch_id) AS new_devices FROM batches b
""")


def rows_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a streaming write of each batch sends, per event day."""
    return _first_batch_per_key(spark, tables_dir).groupBy("batch_id", "dt").agg(F.count(F.lit(1)).alias("rows"))


ROWS_WRITTEN_SQL = with_parsed("""
SELECT batch_id, dt, count(*) AS rows FROM (
  SELECT dt, mid, min(CAST(floor(epoch_us(ingest_ts) / 5000000) AS BIGINT)) AS batch_id FROM entries GROUP BY dt, mid)
GROUP BY batch_id, dt
""")


def ingest_day_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily index the original job produced, keyed by ingest day and device.

    Each (dt, mid) is emitted once, in its first batch, as that batch's
    earliest entry; documents are routed to the collection of the batch's
    UTC day with ``mid`` as the id, so a later batch (or, within a batch, a
    later entry) overwrites an earlier document of the same device.
    """
    rows = _records_with_batch(spark, tables_dir, distinct=False).where(F.col("ok") & F.col("is_entry"))
    payload = ["ts", "partition", "offset", "uid", "ar", "ch", "vc", "hr"]
    emitted = rows.groupBy("dt", "mid").agg(F.min(F.struct("batch_id", *payload)).alias("e"))
    emitted = emitted.select("dt", "mid", "e.*")
    emitted = emitted.withColumn("index_day", utc_day(F.timestamp_seconds(F.col("batch_id") * BATCH_SECONDS)))
    last = emitted.groupBy("index_day", "mid").agg(
        F.max(F.struct("batch_id", "ts", "partition", "offset", "uid", "ar", "ch", "vc", "dt", "hr")).alias("w"))
    return last.select("index_day", "mid", *[F.col(f"w.{c}").alias(c) for c in ["uid", "ar", "ch", "vc", "dt", "hr", "ts"]])


def write_ingest_day_index(docs: DataFrame, path: str) -> None:
    """One collection (partition folder) per index_day; a rerun replaces them."""
    overwrite_partitions(docs, path, ["index_day"])


def ingest_day_index(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    from daybook.operators.tables import read_partitioned

    path = path or run_folder(spark, "ingest_day_index")
    write_ingest_day_index(ingest_day_documents(spark, tables_dir), path)
    return read_partitioned(spark, path, INDEX_SCHEMA).select(*INDEX_COLUMNS)


INGEST_DAY_INDEX_SQL = with_parsed("""
, emitted AS (
  SELECT *, CAST(floor(epoch_us(ingest_ts) / 5000000) AS BIGINT) AS batch_id FROM entries
  QUALIFY row_number() OVER (PARTITION BY dt, mid
    ORDER BY CAST(floor(epoch_us(ingest_ts) / 5000000) AS BIGINT), ts, partition, "offset") = 1),
routed AS (SELECT *, strftime(make_timestamp(batch_id * 5000000), '%Y-%m-%d') AS index_day FROM emitted)
SELECT index_day, mid, uid, ar, ch, vc, dt, hr, ts FROM routed
QUALIFY row_number() OVER (PARTITION BY index_day, mid ORDER BY batch_id DESC, ts DESC, partition DESC, "offset" DESC) = 1
""")
