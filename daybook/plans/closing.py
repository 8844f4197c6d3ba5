"""Close finished days of the live device table."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.versions import VersionedTables
from daybook.plans.refresh import DEVICE_DAYS_SCHEMA, merge_device_days, take_in
from daybook.plans.sql import with_parsed
from daybook.plans.streams import stream_dedup_expiring
from daybook.session import run_folder
from daybook.sources.tables import DAU_COLUMNS, LOG_TOPIC, read_log_records

CLOSING_DELAY = timedelta(hours=25)
CLOSED_SCHEMA = "mid STRING, uid STRING, ar STRING, ch STRING, vc STRING, hr STRING, ts BIGINT"


def last_closed_day(at_ms: int) -> str:
    """The last day that ended (UTC) 25 hours or more before ``at_ms``."""
    return (datetime.fromtimestamp(at_ms / 1000, timezone.utc) - CLOSING_DELAY - timedelta(days=1)).date().isoformat()


def close_days(spark: SparkSession, records: DataFrame, closing_ms: int, path: str) -> DataFrame:
    """Settle every day that is over, with each device's first entry, below ``path``;
    returns all closed days.

    ``records`` hold at least what landed since the last run. Devices that the stream
    dropped as late are among them. Only days that are new or got new records are
    written, into new folders, and all change by one switch. The live table is not
    touched.
    """
    tables = VersionedTables(spark, path)
    changed = merge_device_days(tables, take_in(tables, records))
    over = [part for name, part in tables.runs if name == "device_days" and part <= last_closed_day(closing_ms)]
    due = [day for day in over if day in changed or ("closed", day) not in tables.runs]
    if due:
        rows = tables.read("device_days", DEVICE_DAYS_SCHEMA, due)
        tables.write("closed", rows.select("mid", *[f"first.{name}" for name in ("uid", "ar", "ch", "vc", "hr", "ts")], "part"))
    tables.switch()
    return closed_days(spark, path)


def closed_days(spark: SparkSession, path: str) -> DataFrame:
    return VersionedTables(spark, path).read("closed", CLOSED_SCHEMA).withColumnRenamed("part", "dt").select(*DAU_COLUMNS)


def device_table(live: DataFrame, closed: DataFrame) -> DataFrame:
    """The whole device table: closed days as settled, all others as streamed."""
    return closed.unionByName(live.join(closed.select("dt").distinct(), "dt", "left_anti").select(*DAU_COLUMNS))


def dau_day_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the live table's stream, then close its finished days; returns these."""
    stream_dedup_expiring(spark, tables_dir)
    records = read_log_records(spark, tables_dir).where(F.col("topic") == LOG_TOPIC)
    closing_ms = records.agg(F.max(F.unix_millis("timestamp"))).first()[0]
    return close_days(spark, records, closing_ms or 0, run_folder(spark, "dau_day_close"))


DAU_DAY_CLOSE_SQL = with_parsed("""
SELECT * FROM dau
WHERE dt::DATE + INTERVAL 1 DAY + INTERVAL 25 HOUR
      <= (SELECT max("timestamp") FROM log_records WHERE topic = 'ODS_BASE_LOG')::TIMESTAMP
""")
