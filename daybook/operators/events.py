"""From raw topic records to typed events and session entries.

Parsing happens before deduplication on purpose: replayed copies of a
(partition, offset) are exact copies, so parsing them twice costs a little
CPU, while deduplicating the raw text first would shuffle whole JSON messages
(some tens of kilobytes long). After parsing only narrow rows cross the
network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.logparse import parse_log
from daybook.functions.timefmt import day_hour
from daybook.sources.tables import LOG_TOPIC

PARSED_FIELDS = ["mid", "uid", "ar", "ch", "vc", "has_page", "last_page_id", "is_entry", "ts", "ok", "reason"]


def parse_records(records: DataFrame, topic: str = LOG_TOPIC, keep_value: bool = False) -> DataFrame:
    """Parse every record of ``topic`` (copies included).

    Output: partition, offset, ingest_ts, the parsed fields, and ``value``
    when ``keep_value``. The topic filter is pushed into the Parquet scan.
    """
    parsed = F.col("_p")
    cols = [F.col("partition"), F.col("offset"), F.col("timestamp").alias("ingest_ts")]
    if keep_value:
        cols.append(F.col("value"))
    rows = records.where(F.col("topic") == F.lit(topic))
    rows = rows.select(*cols, F.col("value").alias("_value"))
    parsed_rows = parse_log(rows, "_value", "_p")
    return parsed_rows.select(*[c for c in ["partition", "offset", "ingest_ts", "value"] if keep_value or c != "value"],
                              *[parsed[f].alias(f) for f in PARSED_FIELDS])


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per topic position. Offsets are unique per partition, so this
    shuffle spreads evenly whatever the device mix."""
    return df.dropDuplicates(["partition", "offset"])


def with_day_hour(df: DataFrame, tz: str = "UTC", ts_col: str = "ts") -> DataFrame:
    """Add dt and hr of ``ts``; only valid rows get them (the guard keeps
    out-of-range times away from the conversion)."""
    dt, hr = day_hour(F.col(ts_col), tz)
    guard = F.col("ok") if "ok" in df.columns else F.lit(True)
    return df.withColumn("dt", F.when(guard, dt)).withColumn("hr", F.when(guard, hr))


def valid_events(parsed: DataFrame, tz: str = "UTC") -> DataFrame:
    return with_day_hour(parsed.where(F.col("ok")), tz)


def session_entries(events: DataFrame) -> DataFrame:
    """Session entries: valid page views with no previous page."""
    return events.where(F.col("is_entry"))
