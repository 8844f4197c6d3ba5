"""Consumer positions and topic health: ranges, resume points, lag, gaps,
replays and producer retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.operators import positions as pos
from daybook.plans.common import shared
from daybook.sources.tables import LOG_TOPIC, read_log_records, read_positions

DEFAULT_GROUP = "dau_app_group"

# Offsets are grouped into blocks of this many for the gap scan, so no task
# ever has to sort a whole topic partition.
GAP_BLOCK = 1 << 20


def _log_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log_records(spark, tables_dir).where(F.col("topic") == LOG_TOPIC)


def offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset range consumed per 5-second batch and partition, before any filter."""
    rows = _log_positions(spark, tables_dir).select("partition", "offset", pos.batch_id(F.col("timestamp")).alias("batch_id"))
    return pos.offset_ranges(rows, ["batch_id", "partition"])


OFFSET_RANGES_SQL = """
SELECT CAST(floor(epoch_us("timestamp") / 5000000) AS BIGINT) AS batch_id, partition,
       min("offset") AS from_offset, max("offset") + 1 AS until_offset, count(DISTINCT "offset") AS records
FROM log_records WHERE topic = 'ODS_BASE_LOG' GROUP BY 1, 2
"""


def committed_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resume position of each (topic, group, partition): the last commit."""
    return pos.latest_positions(read_positions(spark, tables_dir))


COMMITTED_POSITIONS_SQL = """
SELECT topic, group_id, partition, until_offset, batch_id, committed_at FROM positions
QUALIFY row_number() OVER (PARTITION BY topic, group_id, partition
                           ORDER BY committed_at DESC, until_offset DESC, batch_id DESC) = 1
"""


def resume_from_positions(spark: SparkSession, tables_dir: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """Records the group still has to process, one per position."""
    rows = pos.records_from_positions(pos.one_per_position(read_log_records(spark, tables_dir)),
                                      read_positions(spark, tables_dir), LOG_TOPIC, group)
    return rows.select("partition", "offset", "timestamp", "value")


RESUME_FROM_POSITIONS_SQL = """
WITH p AS (
  SELECT partition, until_offset FROM positions WHERE topic = 'ODS_BASE_LOG' AND group_id = 'dau_app_group'
  QUALIFY row_number() OVER (PARTITION BY partition ORDER BY committed_at DESC, until_offset DESC, batch_id DESC) = 1)
SELECT DISTINCT r.partition, r."offset", r."timestamp", r.value
FROM log_records r LEFT JOIN p ON p.partition = r.partition
WHERE r.topic = 'ODS_BASE_LOG' AND (p.until_offset IS NULL OR r."offset" >= p.until_offset)
"""


def commit_positions(spark: SparkSession, tables_dir: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """Positions to append after processing the resumed records."""
    rows = pos.records_from_positions(read_log_records(spark, tables_dir).select("topic", "partition", "offset"),
                                      read_positions(spark, tables_dir), LOG_TOPIC, group)
    return pos.next_positions(rows, LOG_TOPIC, group)


COMMIT_POSITIONS_SQL = """
WITH p AS (
  SELECT partition, until_offset FROM positions WHERE topic = 'ODS_BASE_LOG' AND group_id = 'dau_app_group'
  QUALIFY row_number() OVER (PARTITION BY partition ORDER BY committed_at DESC, until_offset DESC, batch_id DESC) = 1)
SELECT 'ODS_BASE_LOG' AS topic, 'dau_app_group' AS group_id, r.partition, max(r."offset") + 1 AS until_offset
FROM log_records r LEFT JOIN p ON p.partition = r.partition
WHERE r.topic = 'ODS_BASE_LOG' AND (p.until_offset IS NULL OR r."offset" >= p.until_offset)
GROUP BY r.partition
"""


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group with a position on the log topic and per partition of the
    topic: end offset, committed position and distinct offsets still ahead.

    The committed positions of all groups cut each partition into spans. The
    offsets of a span are counted once; a group's lag is the sum over the spans
    from its position on, so the work does not grow with the number of groups.
    """
    offsets = _log_positions(spark, tables_dir).select("topic", "partition", "offset").distinct()
    latest = pos.latest_positions(read_positions(spark, tables_dir)).where(F.col("topic") == LOG_TOPIC)
    marks = latest.groupBy("partition").agg(F.sort_array(F.collect_set("until_offset")).alias("marks"))
    known = F.coalesce("marks", F.array().cast("array<bigint>"))
    passed = F.size(F.filter(known, lambda mark: mark <= F.col("offset")))
    spans = shared(offsets.join(marks, on="partition", how="left").groupBy("topic", "partition", passed.alias("passed"))
                   .agg((F.max("offset") + 1).alias("end_offset"), F.count(F.lit(1)).alias("n")))
    ends = spans.groupBy("topic", "partition").agg(F.max("end_offset").alias("end_offset"), F.sum("n").alias("n"))
    groups = latest.select("topic", "group_id").distinct()
    pairs = ends.join(groups, on="topic").join(
        latest.select("topic", "group_id", "partition", F.col("until_offset").alias("committed")),
        on=["topic", "group_id", "partition"], how="left")
    places = latest.join(marks, on="partition").select(
        "partition", "group_id", F.array_position("marks", F.col("until_offset")).alias("place"))
    ahead = (spans.join(places, on="partition").where(F.col("passed") >= F.col("place"))
             .groupBy("group_id", "partition").agg(F.sum("n").alias("ahead")))
    lag = F.when(F.col("committed").isNull(), F.col("n")).otherwise(F.coalesce(F.col("ahead"), F.lit(0)))
    return (pairs.join(ahead, on=["group_id", "partition"], how="left")
            .select("group_id", "partition", "end_offset", "committed", lag.cast("bigint").alias("lag")))


CONSUMER_LAG_SQL = """
WITH o AS (SELECT DISTINCT partition, "offset" FROM log_records WHERE topic = 'ODS_BASE_LOG'),
p AS (
  SELECT group_id, partition, until_offset FROM positions WHERE topic = 'ODS_BASE_LOG'
  QUALIFY row_number() OVER (PARTITION BY group_id, partition ORDER BY committed_at DESC, until_offset DESC, batch_id DESC) = 1),
g AS (SELECT DISTINCT group_id FROM p),
parts AS (SELECT partition, max("offset") + 1 AS end_offset FROM o GROUP BY partition)
SELECT g.group_id, parts.partition, parts.end_offset, p.until_offset AS committed,
       (SELECT count(*) FROM o WHERE o.partition = parts.partition AND (p.until_offset IS NULL OR o."offset" >= p.until_offset)) AS lag
FROM g CROSS JOIN parts LEFT JOIN p ON p.group_id = g.group_id AND p.partition = parts.partition
"""


def offset_gaps(spark: SparkSession, tables_dir: str, block: int = GAP_BLOCK) -> DataFrame:
    """Every gap between consecutive landed offsets of each topic partition.

    Offsets are cut into fixed blocks. Gaps inside a block come from a window
    over that block alone; gaps between blocks come from the blocks' first and
    last offsets, a table with one row per block. No single task sorts a
    whole partition.
    """
    offsets = read_log_records(spark, tables_dir).select("topic", "partition", "offset").distinct()
    offsets = offsets.withColumn("block", F.floor(F.col("offset") / F.lit(block)))
    inner = Window.partitionBy("topic", "partition", "block").orderBy("offset")
    within = (offsets.withColumn("next_offset", F.lead("offset").over(inner))
              .select("topic", "partition", F.col("offset").alias("after_offset"), "next_offset"))
    bounds = offsets.groupBy("topic", "partition", "block").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    across = Window.partitionBy("topic", "partition").orderBy("block")
    between = (bounds.withColumn("next_offset", F.lead("lo").over(across))
               .select("topic", "partition", F.col("hi").alias("after_offset"), "next_offset"))
    pairs = within.unionByName(between).where(F.col("next_offset").isNotNull())
    return (pairs.where(F.col("next_offset") - F.col("after_offset") > 1)
            .select("topic", "partition", "after_offset", "next_offset",
                    (F.col("next_offset") - F.col("after_offset") - 1).alias("missing")))


OFFSET_GAPS_SQL = """
SELECT topic, partition, after_offset, next_offset, next_offset - after_offset - 1 AS missing FROM (
  SELECT topic, partition, "offset" AS after_offset,
         lead("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS next_offset
  FROM (SELECT DISTINCT topic, partition, "offset" FROM log_records))
WHERE next_offset - after_offset > 1
"""


def replayed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic positions landed more than once, with their number of copies."""
    rows = read_log_records(spark, tables_dir).groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("copies"))
    return rows.where(F.col("copies") > 1)


REPLAYED_RECORDS_SQL = """
SELECT topic, partition, "offset", count(*) AS copies FROM log_records GROUP BY 1, 2, 3 HAVING count(*) > 1
"""


def producer_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages sent more than once at different offsets, each naming the original.

    Messages are grouped by a SHA-256 digest of their text, so only 32-byte
    digests cross the shuffle instead of whole messages. The original of a
    group (smallest timestamp, partition, offset) is a partial aggregate, so a
    message repeated very often does not gather in one task.
    """
    rows = shared(_log_positions(spark, tables_dir)
                  .where(F.col("value").isNotNull() & (F.length("value") > 0))
                  .select("partition", "offset", "timestamp", F.sha2(F.col("value"), 256).alias("digest"))
                  .dropDuplicates(["partition", "offset"]))
    first = rows.groupBy("digest").agg(F.min(F.struct("timestamp", "partition", "offset")).alias("f"),
                                      F.count(F.lit(1)).alias("n"))
    first = first.where(F.col("n") > 1).select(
        "digest", F.col("f.partition").alias("first_partition"), F.col("f.offset").alias("first_offset"))
    return (rows.join(first, on="digest")
            .where((F.col("partition") != F.col("first_partition")) | (F.col("offset") != F.col("first_offset")))
            .select("partition", "offset", "first_partition", "first_offset"))


PRODUCER_DUPLICATES_SQL = """
WITH r AS (SELECT DISTINCT partition, "offset", "timestamp", value FROM log_records
           WHERE topic = 'ODS_BASE_LOG' AND value IS NOT NULL AND value <> ''),
f AS (SELECT value, partition AS first_partition, "offset" AS first_offset FROM r
      QUALIFY row_number() OVER (PARTITION BY value ORDER BY "timestamp", partition, "offset") = 1)
SELECT r.partition, r."offset", f.first_partition, f.first_offset
FROM r JOIN f ON f.value = r.value
WHERE NOT (r.partition = f.first_partition AND r."offset" = f.first_offset)
"""


def position_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that moved a group's position backwards.

    Commits of one (topic, group, partition) are ordered by time. The running
    maximum of earlier commits is split in two so no task orders a whole
    partition's history: within each UTC day of commits a window over that
    day alone, and across days a window over one row per day (its maximum).
    """
    from daybook.functions.timefmt import utc_day

    key = ["topic", "group_id", "partition"]
    commits = read_positions(spark, tables_dir).distinct().withColumn("day", utc_day(F.col("committed_at")))
    within = (Window.partitionBy(*key, "day").orderBy("committed_at", "until_offset")
              .rowsBetween(Window.unboundedPreceding, -1))
    commits = commits.withColumn("prior_in_day", F.max("until_offset").over(within))
    days = commits.groupBy(*key, "day").agg(F.max("until_offset").alias("day_max"))
    earlier = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*key, "day", F.max("day_max").over(earlier).alias("prior_days"))
    flagged = commits.join(days, on=[*key, "day"]).withColumn(
        "prior_max", F.greatest("prior_in_day", "prior_days"))
    return (flagged.where(F.col("until_offset") < F.col("prior_max"))
            .select("topic", "group_id", "partition", "committed_at", "until_offset", "batch_id", "prior_max"))


POSITION_ANOMALIES_SQL = """
SELECT topic, group_id, partition, committed_at, until_offset, batch_id, prior_max FROM (
  SELECT *, max(until_offset) OVER (PARTITION BY topic, group_id, partition ORDER BY committed_at, until_offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM (SELECT DISTINCT * FROM positions))
WHERE until_offset < prior_max
"""
