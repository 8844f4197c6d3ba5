"""Streaming jobs: the resumable DAU table, first-entry documents, counters
and continuously updated device counts.

Every job runs one micro-batch query with a checkpoint. Jobs that write
several outputs do so in ``foreachBatch`` in a fixed order (quarantine and
data first, consumer positions last) and make each write idempotent by
overwriting only partitions that belong to the batch, so a batch replayed
after a failure replaces its own output and nothing else.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from daybook.functions.documents import event_document
from daybook.functions.timefmt import utc_day
from daybook.operators import positions as pos
from daybook.operators.events import parse_records, with_day_hour
from daybook.operators.firsts import first_per_key
from daybook.operators.tables import overwrite_partitions, read_folders, read_or_empty, upsert_partitions
from daybook.sources.tables import DAU_COLUMNS, LOG_TOPIC
from daybook.streaming.counted import RANGES_SCHEMA, uncounted, write_ranges
from daybook.streaming.dedup import EXPIRY_DELAY, entry_stream

KEY = ["dt", "mid"]
WINNER_ORDER = ["ts", "partition", "offset"]

# The streamed DAU table: partitioned by event day, then by query and
# micro-batch, so a replayed batch overwrites exactly its own files. The query
# id lives in the checkpoint: batch numbers start again under a new one.
STREAM_TABLE_SCHEMA = ("mid STRING, uid STRING, ar STRING, ch STRING, vc STRING, hr STRING, ts BIGINT, "
                       "partition INT, offset BIGINT, dt STRING, query_id STRING, batch_id BIGINT")
DOC_TABLE_SCHEMA = "mid STRING, doc STRING, dt STRING, query_id STRING, batch_id BIGINT"
# What any of these tables tells about devices seen.
SEEN_SCHEMA = "mid STRING, dt STRING, query_id STRING, batch_id BIGINT"
QUARANTINE_SCHEMA = "partition INT, offset BIGINT, ingest_ts TIMESTAMP, value STRING, reason STRING, query_id STRING, batch_id BIGINT"
COMMITS_SCHEMA = ("topic STRING, group_id STRING, partition INT, until_offset BIGINT, committed_at TIMESTAMP, "
                  "query_id STRING, batch_id BIGINT")
BATCH = ["query_id", "batch_id"]

BatchFn = Callable[[DataFrame, int], None]


@dataclass
class TablePaths:
    """Folders of one streaming DAU job; all must be on shared storage.

    ``written`` (optional) receives rows written per micro-batch and day,
    ``counted`` (optional) the positions counted, with their session entries.
    """

    table: str
    quarantine: str
    commits: str
    checkpoint: str
    written: str | None = None
    counted: str | None = None


def start(writer: DataStreamWriter, checkpoint: str, trigger: str | None = "5 seconds") -> StreamingQuery:
    """Start a query on a processing-time trigger, or, with ``trigger=None``,
    process everything available now and stop."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    query = start(writer, checkpoint, None)
    query.awaitTermination()


def query_id(spark: SparkSession, checkpoint: str) -> str | None:
    """Id of the query that owns ``checkpoint``, or None before its first start."""
    try:
        return spark.read.schema("id STRING").json(f"{checkpoint}/metadata").first()["id"]
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class DauTableBatch:
    """foreachBatch body of the resumable DAU table, its JSON variant and the counters.

    For micro-batch ``batch_id``:

    1. Rejected records go to the quarantine, with their reason.
    2. Each (dt, mid) of the batch's session entries keeps its earliest entry.
    3. Keys already written by earlier batches are dropped: the table is the
       per-day device state, so a device counts as seen exactly when its
       write has been committed. Only the batch's own days are read.
    4. New rows are written into (dt, query, batch) partitions, and their count
       per day into ``paths.written`` when given.
    5. With ``paths.counted``, session entries that no earlier batch held are counted.
    6. Only then, the batch's per-partition end offsets are committed.

    ``output`` is "rows", "documents" (the first entry's whole JSON object) or
    "keys" (the table only remembers devices). ``to_console`` prints the new
    rows or documents; ``report`` names the counts to print per batch.

    A replay of the batch (after a failed write, or a stop before the
    checkpoint commit) recomputes the same rows, ignoring its own earlier
    partial output, and overwrites the same partitions: nothing is lost or
    repeated.
    """

    def __init__(self, spark: SparkSession, paths: TablePaths, topic: str = LOG_TOPIC,
                 group: str = "dau_app_group", tz: str = "UTC", output: str = "rows", to_console: bool = False,
                 report: Sequence[str] = ()):
        self.spark = spark
        self.paths = paths
        self.topic = topic
        self.group = group
        self.tz = tz
        self.output = output
        self.to_console = to_console
        self.report = report
        self.query = None

    def own(self, batch_id: int) -> Column:
        """Rows that an earlier attempt at this batch wrote."""
        return (F.col("query_id") == F.lit(self.query)) & (F.col("batch_id") == F.lit(batch_id))

    def new_rows(self, records: DataFrame, batch_id: int) -> DataFrame:
        entries = with_day_hour(records.where(F.col("ok") & F.col("is_entry")), self.tz)
        payload = {"rows": ["uid", "ar", "ch", "vc", "hr"], "documents": ["hr", "value"], "keys": []}[self.output]
        firsts = first_per_key(entries, KEY, WINNER_ORDER, payload)
        # One entry per event day in the batch; only the folders of these days are read.
        days = [row["dt"] for row in entries.select("dt").distinct().collect()]
        seen = read_folders(self.spark, self.paths.table, SEEN_SCHEMA, "dt", days).where(~self.own(batch_id)).select(*KEY)
        fresh = firsts.join(seen, on=KEY, how="left_anti")
        columns = {"rows": ["uid", "ar", "ch", "vc", "hr", "ts", "partition", "offset"], "keys": [],
                   "documents": [event_document(F.col("value"), {"dt": F.col("dt"), "hr": F.col("hr")}).alias("doc")]}
        return fresh.select("mid", *columns[self.output], "dt", *self.marks(batch_id))

    def marks(self, batch_id: int) -> list[Column]:
        return [F.lit(self.query).alias("query_id"), F.lit(batch_id).alias("batch_id")]

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        self.query = self.query or query_id(self.spark, self.paths.checkpoint) or "direct"
        records = parse_records(batch_df, topic=self.topic, keep_value=True)
        # Message texts are kept only where they are written out.
        written = ~F.col("ok") | F.col("is_entry") if self.output == "documents" else ~F.col("ok")
        records = records.withColumn("value", F.when(written, F.col("value"))).persist()
        try:
            rejects = records.where(~F.col("ok")).select("partition", "offset", "ingest_ts", "value", "reason",
                                                         *self.marks(batch_id))
            overwrite_partitions(rejects, self.paths.quarantine, BATCH)
            # Few files per day, also where a batch is large.
            rows = self.new_rows(records, batch_id).hint("rebalance", "dt").persist()
            overwrite_partitions(rows, self.paths.table, ["dt", *BATCH])
            if self.paths.written:
                written = rows.groupBy("dt", *BATCH).agg(F.count(F.lit(1)).alias("rows"))
                overwrite_partitions(written, self.paths.written, BATCH)
            if self.to_console:
                for row in rows.select("doc" if self.output == "documents" else F.to_json(F.struct(*DAU_COLUMNS))).toLocalIterator():
                    print(row[0])
            if self.paths.counted:
                self.count_entries(records, rows, batch_id)
            rows.unpersist()
            self.commit_positions(records, batch_id)
        finally:
            records.unpersist()

    def count_entries(self, records: DataFrame, rows: DataFrame, batch_id: int) -> None:
        positions = records.select("partition", "offset", (F.col("ok") & F.col("is_entry")).alias("is_entry"))
        new = uncounted(self.spark, positions, self.paths.counted, self.own(batch_id)).persist()
        write_ranges(new, self.paths.counted, self.marks(batch_id))
        counts = {"entries": lambda: new.where("is_entry").count(), "new devices": rows.count}
        if self.report:
            print(f"batch {batch_id}:", ", ".join(f"{counts[name]()} {name}" for name in self.report))
        new.unpersist()

    def commit_positions(self, records: DataFrame, batch_id: int) -> None:
        ends = pos.next_positions(records, self.topic, self.group)
        ends = ends.select("topic", "group_id", "partition", "until_offset",
                           F.current_timestamp().alias("committed_at"), *self.marks(batch_id))
        overwrite_partitions(ends, self.paths.commits, BATCH)


def dau_table_stream(records: DataFrame, positions: DataFrame | None, paths: TablePaths,
                     batch_fn: BatchFn) -> DataStreamWriter:
    """The flagship dataflow up to its sink: raw records of the topic from the
    stored positions, handed to ``batch_fn`` per micro-batch, which parses
    them once.

    ``positions`` (committed positions, a static table) sets each
    partition's start; it is joined to the stream on partition and is tiny.
    """
    topic = getattr(batch_fn, "topic", LOG_TOPIC)
    group = getattr(batch_fn, "group", "dau_app_group")
    records = records.where(F.col("topic") == F.lit(topic))
    if positions is not None:
        records = pos.records_from_positions(records, positions, topic, group)
    return records.writeStream.foreachBatch(batch_fn)


def resume_positions(spark: SparkSession, stored: DataFrame | None, paths: TablePaths) -> DataFrame | None:
    """Committed positions for a new checkpoint: the job's own, else the stored ones."""
    own = read_or_empty(spark, paths.commits, COMMITS_SCHEMA).drop("query_id")
    if own.isEmpty():
        return stored
    return own if stored is None else pos.with_own_commits(stored, own)


def run_dau_table(spark: SparkSession, records: DataFrame, positions: DataFrame | None, paths: TablePaths,
                  topic: str = LOG_TOPIC, group: str = "dau_app_group", tz: str = "UTC",
                  trigger: str | None = "5 seconds", output: str = "rows", to_console: bool = False,
                  report: Sequence[str] = (), batch_fn: BatchFn | None = None) -> StreamingQuery:
    """Start the resumable DAU table stream, or a variant of it (see ``DauTableBatch``).

    Arguments name the topic, consumer group, time zone and folders;
    restarting with the same ``paths`` resumes from the checkpoint. With a new
    checkpoint on an existing table, each partition starts where the job last
    committed; the table keeps all rows, and no key is written twice. This
    needs each partition's records to land in the order of their offsets.
    """
    fn = batch_fn or DauTableBatch(spark, paths, topic, group, tz, output, to_console, report)
    if query_id(spark, paths.checkpoint) is None:
        positions = resume_positions(spark, positions, paths)
    return start(dau_table_stream(records, positions, paths, fn), paths.checkpoint, trigger)


def read_stream_table(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, STREAM_TABLE_SCHEMA).select(*DAU_COLUMNS)


def read_doc_table(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, DOC_TABLE_SCHEMA).select("dt", "mid", "doc")


class MergeBatch:
    """foreachBatch body that merges each batch's first entries into the
    stored day partitions: per (dt, mid) the smallest (ts, partition,
    offset) seen so far wins, so late records move the winner. Only touched
    days are rewritten; replaying a batch leaves the table unchanged."""

    def __init__(self, spark: SparkSession, table: str, tz: str = "UTC"):
        self.spark = spark
        self.table = table
        self.tz = tz

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        from daybook.plans.stored import MERGE_COLUMNS, merge_first_entries

        parsed = parse_records(batch_df)
        entries = with_day_hour(parsed.where(F.col("ok") & F.col("is_entry")), self.tz)
        firsts = first_per_key(entries, KEY, WINNER_ORDER, ["uid", "ar", "ch", "vc", "hr"]).persist()
        try:
            if not firsts.isEmpty():
                merge_first_entries(self.spark, firsts.select(*MERGE_COLUMNS), self.table)
        finally:
            firsts.unpersist()


def merge_stream(records: DataFrame, batch_fn: BatchFn) -> DataStreamWriter:
    """Raw records to ``batch_fn``, which parses each micro-batch."""
    return records.writeStream.foreachBatch(batch_fn)


def read_counts(spark: SparkSession, paths: TablePaths) -> DataFrame:
    """(query_id, batch_id, entries, new_devices) of every micro-batch with records."""
    entries = read_or_empty(spark, paths.counted, RANGES_SCHEMA).groupBy(*BATCH).agg(F.sum("entries").alias("entries"))
    devices = read_or_empty(spark, paths.table, SEEN_SCHEMA).groupBy(*BATCH).agg(F.count(F.lit(1)).alias("new_devices"))
    return entries.join(devices, BATCH, "full").select(
        *BATCH, *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("entries", "new_devices")])


class UpsertBatch:
    """foreachBatch body for aggregations in update mode: the batch's updated
    groups replace the stored ones by key, rewriting only touched days."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], day_col: str, schema: str):
        self.spark = spark
        self.path = path
        self.keys = keys
        self.day_col = day_col
        self.schema = schema

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        rows = batch_df.persist()
        try:
            if not rows.isEmpty():
                upsert_partitions(self.spark, rows, self.path, self.keys, self.day_col, self.schema)
        finally:
            rows.unpersist()


def devices_per_day_stream(records: DataFrame, by: list[str], tz: str = "UTC") -> DataFrame:
    """Distinct devices per ``by`` groups (which include dt), updated per batch."""
    entries = entry_stream(records, tz)
    return entries.dropDuplicates([*by, "mid"]).groupBy(*by).agg(F.count(F.lit(1)).alias("devices"))


HOURLY_SCHEMA = ("window_start TIMESTAMP, entries BIGINT, entries_before BIGINT, query_id STRING, batch_id BIGINT, "
                 "day STRING")


class HourlyEntriesBatch:
    """foreachBatch body that adds each batch's session entries to the stored
    count of their UTC hour. A landed copy counts once, whenever it arrives.

    A window keeps its count from before its last batch, so a replayed batch
    adds to that one. Only the batch's days are read and rewritten.
    """

    def __init__(self, spark: SparkSession, table: str, counted: str, checkpoint: str):
        self.spark, self.table, self.counted, self.checkpoint = spark, table, counted, checkpoint

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        query = query_id(self.spark, self.checkpoint)
        own = (F.col("query_id") == F.lit(query)) & (F.col("batch_id") == F.lit(batch_id))
        marks = [F.lit(query).alias("query_id"), F.lit(batch_id).cast("bigint").alias("batch_id")]
        is_entry = F.col("ok") & F.col("is_entry")
        hour = F.when(is_entry, F.timestamp_seconds(F.expr("ts div 3600000 * 3600"))).alias("window_start")
        positions = parse_records(batch_df).select("partition", "offset", is_entry.alias("is_entry"), hour)
        new = uncounted(self.spark, positions.persist(), self.counted, own).persist()
        added = new.where("is_entry").groupBy("window_start").agg(F.count(F.lit(1)).alias("added"))
        added = added.withColumn("day", utc_day(F.col("window_start"))).persist()
        days = [row["day"] for row in added.select("day").distinct().collect()]
        stored = read_folders(self.spark, self.table, HOURLY_SCHEMA, "day", days)
        base = F.coalesce(F.when(own, F.col("entries_before")).otherwise(F.col("entries")), F.lit(0))
        kept = stored.join(added, ["window_start", "day"], "left_anti")
        changed = added.join(stored, ["window_start", "day"], "left").select(
            "window_start", (base + F.col("added")).alias("entries"), base.alias("entries_before"), *marks, "day")
        overwrite_partitions(kept.unionByName(changed), self.table, ["day"])
        write_ranges(new, self.counted, marks)
        for rows in (added, new, positions):
            rows.unpersist()


def late_rows_stream(records: DataFrame, tz: str = "UTC", delay: str = EXPIRY_DELAY) -> DataFrame:
    """Every record (``in_time`` false) beside the session entries that a
    watermark of ``delay`` lets through (``in_time`` true)."""
    columns = ["partition", "offset", "is_entry", "dt"]
    every = with_day_hour(parse_records(records), tz).withColumn("is_entry", F.col("ok") & F.col("is_entry"))
    passed = entry_stream(records, tz).withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["partition", "offset"])
    return every.select(*columns, F.lit(False).alias("in_time")).unionByName(passed.select(*columns, F.lit(True).alias("in_time")))


class LateRowsBatch:
    """foreachBatch body that counts, per event day, the session entries of
    ``late_rows_stream`` that the watermark dropped: those new to the stream
    that did not come through it. Landed copies do not count again."""

    def __init__(self, spark: SparkSession, table: str, counted: str, checkpoint: str):
        self.spark, self.table, self.counted, self.checkpoint = spark, table, counted, checkpoint

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        query = query_id(self.spark, self.checkpoint)
        own = (F.col("query_id") == F.lit(query)) & (F.col("batch_id") == F.lit(batch_id))
        marks = [F.lit(query).alias("query_id"), F.lit(batch_id).alias("batch_id")]
        rows = batch_df.persist()
        new = uncounted(self.spark, rows.where(~F.col("in_time")), self.counted, own).persist()
        late = new.where("is_entry").join(rows.where("in_time").select("partition", "offset"), ["partition", "offset"], "left_anti")
        overwrite_partitions(late.groupBy("dt").agg(F.count(F.lit(1)).alias("late_entries")).select("*", *marks), self.table, BATCH)
        write_ranges(new, self.counted, marks)
        new.unpersist()
        rows.unpersist()


def count_late_rows(spark: SparkSession, records: DataFrame, root: str, tz: str = "UTC") -> DataFrame:
    """(dt, late_entries) over all records available now; folders lie below ``root``."""
    batch = LateRowsBatch(spark, f"{root}/late", f"{root}/counted", f"{root}/checkpoint")
    run_to_end(late_rows_stream(records, tz).writeStream.foreachBatch(batch), f"{root}/checkpoint")
    late = read_or_empty(spark, f"{root}/late", "dt STRING, late_entries BIGINT, query_id STRING, batch_id BIGINT")
    return late.groupBy("dt").agg(F.sum("late_entries").alias("late_entries"))
