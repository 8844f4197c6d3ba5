"""One table of all daily device reports, kept up to date by nightly runs."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.events import parse_records, with_day_hour
from daybook.operators.graph import landed
from daybook.operators.versions import VersionedTables
from daybook.plans.sql import with_parsed
from daybook.session import run_folder
from daybook.sources.tables import read_log_records
from daybook.streaming.counted import ranges_of, spans_of, without_ranges

FIRST = "STRUCT<ts: BIGINT, partition: INT, offset: BIGINT, uid: STRING, ar: STRING, ch: STRING, vc: STRING, hr: STRING>"
DEVICE_DAYS_SCHEMA = f"mid STRING, first {FIRST}, entries BIGINT"
DEVICES_SCHEMA = "mid STRING, first_dt STRING"
TAKEN_SCHEMA = "partition INT, block BIGINT, from_offset BIGINT, until_offset BIGINT, entries BIGINT"
REPORT_SCHEMA = "dimension STRING, value STRING, devices BIGINT, entries BIGINT, new_devices BIGINT, returned BIGINT"


def take_in(tables: VersionedTables, records: DataFrame) -> DataFrame:
    """(part = dt, mid, first, entries): what ``records`` add to each device day. Records
    that an earlier run took in, and further copies of one, are left out."""
    parsed = with_day_hour(parse_records(records)).withColumn("is_entry", F.col("ok") & F.col("is_entry"))
    rows = landed(parsed.select("partition", "offset", "is_entry", "mid", "uid", "ar", "ch", "vc", "ts", "dt", "hr"), "parsed-log")
    taken = tables.read("taken", TAKEN_SCHEMA, [str(span) for span in spans_of(rows)])
    new = landed(without_ranges(rows, taken), "new-records")
    ranges = ranges_of(new).withColumn("part", F.col("span").cast("string")).drop("span")
    touched = taken.join(ranges.select("part").distinct(), "part", "left_semi")
    tables.write("taken", touched.select(*ranges.columns).unionByName(ranges))
    first = F.min(F.struct("ts", "partition", "offset", "uid", "ar", "ch", "vc", "hr")).alias("first")
    days = new.where("is_entry").groupBy(F.col("dt").alias("part"), "mid").agg(first, F.count(F.lit(1)).alias("entries"))
    return landed(days, "new-device-days")


def merge_device_days(tables: VersionedTables, added: DataFrame) -> set[str]:
    """Bring the stored first entries and counts of the days in ``added`` up to date; returns these days."""
    days = {row["part"] for row in added.select("part").distinct().collect()}
    if days:
        both = tables.read("device_days", DEVICE_DAYS_SCHEMA, list(days)).unionByName(added)
        tables.write("device_days", both.groupBy("part", "mid").agg(F.min("first").alias("first"), F.sum("entries").alias("entries")))
    return days


def day_after(day: str, days: int = 1) -> str:
    return (date.fromisoformat(day) + timedelta(days)).isoformat() if "0001-01-01" < day < "9999-12-31" else ""


def refresh_reports(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    """Take ``records`` into the reports below ``path`` and return the whole table.

    A record changes its own day. It also tells that a device of the day before came
    back, and, if it is the device's earliest, that the day once held to be its first
    was not. Only these days are computed anew. All tables of the job change by one
    switch at the end: until then the earlier report stays as it is, and a run that
    failed can simply be repeated.
    """
    tables = VersionedTables(spark, path)
    added = take_in(tables, records)
    days = merge_device_days(tables, added)
    if days:
        known = tables.read("devices", DEVICES_SCHEMA)
        firsts = added.groupBy("mid").agg(F.min("part").alias("new_dt")).join(known, "mid", "full")
        firsts = landed(firsts.select("mid", "new_dt", F.col("first_dt").alias("old_dt")), "device-firsts")
        tables.write("devices", firsts.select("mid", F.least("new_dt", "old_dt").alias("first_dt"), F.lit("all").alias("part")))
        moved = {row["old_dt"] for row in firsts.where("new_dt < old_dt").select("old_dt").distinct().collect()}
        tables.write("report", day_reports(tables, days | {day_after(day, -1) for day in days} | moved))
    tables.switch()
    return tables.read("report", REPORT_SCHEMA).withColumnRenamed("part", "dt").select(
        "dt", *[field.split()[0] for field in REPORT_SCHEMA.split(", ")])


def day_reports(tables: VersionedTables, days: set[str]) -> DataFrame:
    """The report rows of ``days``, from the device days."""
    rows = tables.read("device_days", DEVICE_DAYS_SCHEMA, list(days))
    later = tables.read("device_days", DEVICE_DAYS_SCHEMA, [day_after(day) for day in days])
    later = later.select("mid", F.date_sub(F.to_date("part"), 1).cast("string").alias("part"), F.lit(True).alias("back"))
    rows = rows.join(later, ["part", "mid"], "left").join(tables.read("devices", DEVICES_SCHEMA).drop("part"), "mid")
    groups = [F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("value"))]
    groups += [F.struct(F.lit(name).alias("dimension"), F.col(f"first.{name}").alias("value")) for name in ("ar", "ch", "vc")]
    rows = rows.select("part", "entries", (F.col("first_dt") == F.col("part")).alias("new"), "back", F.explode(F.array(*groups)).alias("g"))
    return rows.groupBy("part", "g.dimension", "g.value").agg(
        F.count(F.lit(1)).alias("devices"), F.sum("entries").alias("entries"), F.count_if("new").alias("new_devices"),
        F.count_if("back").alias("returned"))


def daily_report_refresh(spark: SparkSession, tables_dir: str, split: str = "2025-03-17 00:00:00") -> DataFrame:
    """The report after two runs: over the records ingested before ``split`` (UTC), then over the rest."""
    records, path = read_log_records(spark, tables_dir), run_folder(spark, "daily_reports")
    earlier = F.col("timestamp") < F.lit(f"{split}+00:00").cast("timestamp")
    refresh_reports(spark, records.where(earlier), path)
    return refresh_reports(spark, records.where(~earlier), path)


DAILY_REPORT_SQL = with_parsed("""
, days AS (SELECT dt, mid, count(*) AS entries FROM entries GROUP BY ALL),
facts AS (
  SELECT d.dt, d.ar, d.ch, d.vc, e.entries,
         NOT EXISTS (SELECT 1 FROM days o WHERE o.mid = d.mid AND o.dt < d.dt) AS is_new,
         EXISTS (SELECT 1 FROM days o WHERE o.mid = d.mid AND o.dt = strftime(d.dt::DATE + 1, '%Y-%m-%d')) AS back
  FROM dau d JOIN days e USING (dt, mid)),
grouped AS (
  SELECT dt, 'all' AS dimension, NULL AS value, entries, is_new, back FROM facts
  UNION ALL SELECT dt, 'ar', ar, entries, is_new, back FROM facts
  UNION ALL SELECT dt, 'ch', ch, entries, is_new, back FROM facts
  UNION ALL SELECT dt, 'vc', vc, entries, is_new, back FROM facts)
SELECT dt, dimension, value, count(*) AS devices, sum(entries)::BIGINT AS entries,
       count(*) FILTER (is_new) AS new_devices, count(*) FILTER (back) AS returned
FROM grouped GROUP BY dt, dimension, value
""")
