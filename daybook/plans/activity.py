"""Daily-active-device reports: the DAU table and the metrics built on it.

All counts of devices use exact distinct counting. Spark plans ``count
distinct`` as two aggregation steps, first on (group, mid), so a single
device with a large share of records is collapsed on the map side and no
task receives a whole hot group. Entry counts are taken after the
per-position dedup, whose shuffle is keyed by (partition, offset) and so
spreads evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.operators.firsts import not_seen
from daybook.plans.common import dau, device_days, entries, shared
from daybook.plans.sql import with_parsed
from daybook.sources.tables import DAU_COLUMNS, read_areas, read_dau_daily


def _next_day(dt: F.Column, days: int = 1) -> F.Column:
    return F.date_add(F.to_date(dt), days).cast("string")


def dau_records(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """For each day and device, the device's first session entry that day,
    flattened to (mid, uid, ar, ch, vc, dt, hr, ts)."""
    return dau(spark, tables_dir, tz)


DAU_RECORDS_SQL = with_parsed("SELECT * FROM dau")


def new_vs_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DAU records whose (dt, mid) the stored daily table does not hold yet."""
    return not_seen(dau(spark, tables_dir), read_dau_daily(spark, tables_dir), ["dt", "mid"]).select(*DAU_COLUMNS)


NEW_VS_SEEN_SQL = with_parsed("""
SELECT d.* FROM dau d WHERE NOT EXISTS (SELECT 1 FROM dau_daily s WHERE s.dt = d.dt AND s.mid = d.mid)
""")


def dau_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active devices per event day."""
    return entries(spark, tables_dir, distinct=False).groupBy("dt").agg(F.count_distinct("mid").alias("devices"))


DAU_BY_DAY_SQL = with_parsed("SELECT dt, count(DISTINCT mid) AS devices FROM entries GROUP BY dt")


def dau_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DAU records per (dt, hour of the day's first entry)."""
    return dau(spark, tables_dir).groupBy("dt", "hr").agg(F.count(F.lit(1)).alias("devices"))


DAU_BY_HOUR_SQL = with_parsed("SELECT dt, hr, count(*) AS devices FROM dau GROUP BY dt, hr")


def dau_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DAU records per (dt, area code) with area name and region.

    The area lookup is joined after aggregation, to one row per (dt, ar);
    Spark broadcasts it when its measured size is under the broadcast
    threshold and falls back to a shuffle join otherwise.
    """
    counts = dau(spark, tables_dir).groupBy("dt", "ar").agg(F.count(F.lit(1)).alias("devices"))
    areas = read_areas(spark, tables_dir)
    return counts.join(areas, on="ar", how="left").select("dt", "ar", "area_name", "region", "devices")


DAU_BY_AREA_SQL = with_parsed("""
SELECT c.dt, c.ar, a.area_name, a.region, c.devices
FROM (SELECT dt, ar, count(*) AS devices FROM dau GROUP BY dt, ar) c LEFT JOIN areas a ON a.ar = c.ar
""")


def dau_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dau(spark, tables_dir).groupBy("dt", "ch").agg(F.count(F.lit(1)).alias("devices"))


DAU_BY_CHANNEL_SQL = with_parsed("SELECT dt, ch, count(*) AS devices FROM dau GROUP BY dt, ch")


def dau_by_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dau(spark, tables_dir).groupBy("dt", "vc").agg(F.count(F.lit(1)).alias("devices"))


DAU_BY_VERSION_SQL = with_parsed("SELECT dt, vc, count(*) AS devices FROM dau GROUP BY dt, vc")


def version_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each day's active devices on each app version."""
    by_version = dau_by_version(spark, tables_dir)
    day_total = F.sum("devices").over(Window.partitionBy("dt"))
    return by_version.withColumn("share", F.col("devices") / day_total)


VERSION_ADOPTION_SQL = with_parsed("""
SELECT dt, vc, devices, devices / sum(devices) OVER (PARTITION BY dt) AS share
FROM (SELECT dt, vc, count(*) AS devices FROM dau GROUP BY dt, vc)
""")


def weekly_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices active in the seven days ending on each active day.

    Each (dt, mid) is fanned out to the seven windows it belongs to (a fixed
    factor of 7, not a pairing of rows), then counted distinct per window end.
    """
    days = shared(device_days(spark, tables_dir))
    fanned = days.select(F.explode(F.sequence(F.lit(0), F.lit(6))).alias("k"), "dt", "mid")
    fanned = fanned.select(F.date_add(F.to_date("dt"), F.col("k")).cast("string").alias("end_dt"), "mid")
    counts = fanned.groupBy("end_dt").agg(F.count_distinct("mid").alias("devices"))
    active_days = days.select(F.col("dt").alias("end_dt")).distinct()
    return counts.join(active_days, on="end_dt", how="left_semi").select(F.col("end_dt").alias("dt"), "devices")


WEEKLY_ACTIVE_DEVICES_SQL = with_parsed("""
SELECT d.dt, count(DISTINCT e.mid) AS devices
FROM (SELECT DISTINCT dt FROM entries) d
JOIN entries e ON CAST(e.dt AS DATE) BETWEEN CAST(d.dt AS DATE) - 6 AND CAST(d.dt AS DATE)
GROUP BY d.dt
""")


def monthly_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = entries(spark, tables_dir, distinct=False)
    return rows.groupBy(F.substring("dt", 1, 7).alias("month")).agg(F.count_distinct("mid").alias("devices"))


MONTHLY_ACTIVE_DEVICES_SQL = with_parsed("""
SELECT substr(dt, 1, 7) AS month, count(DISTINCT mid) AS devices FROM entries GROUP BY 1
""")


def dau_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's DAU next to the previous calendar day's, with the change."""
    daily = shared(dau_by_day(spark, tables_dir))
    prev = daily.select(_next_day(F.col("dt")).alias("dt"), F.col("devices").alias("prev_devices"))
    return (daily.join(prev, on="dt", how="left")
            .select("dt", "devices", "prev_devices", (F.col("devices") - F.col("prev_devices")).alias("change")))


DAU_DAY_OVER_DAY_SQL = with_parsed("""
, daily AS (SELECT dt, count(DISTINCT mid) AS devices FROM entries GROUP BY dt)
SELECT a.dt, a.devices, b.devices AS prev_devices, a.devices - b.devices AS change
FROM daily a LEFT JOIN daily b ON CAST(b.dt AS DATE) = CAST(a.dt AS DATE) - 1
""")


def dau_hourly_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and hour 00-23, how many devices had their first entry by then."""
    per_hour = shared(dau(spark, tables_dir).groupBy("dt", "hr").agg(F.count(F.lit(1)).alias("n")))
    days = per_hour.select("dt").distinct()
    grid = days.select("dt", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h"))
    grid = grid.select("dt", F.lpad(F.col("h").cast("string"), 2, "0").alias("hr"))
    running = Window.partitionBy("dt").orderBy("hr").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (grid.join(per_hour, on=["dt", "hr"], how="left")
            .select("dt", "hr", F.sum(F.coalesce(F.col("n"), F.lit(0))).over(running).alias("devices")))


DAU_HOURLY_CUMULATIVE_SQL = with_parsed("""
SELECT d.dt, h.hr, (SELECT count(*) FROM dau x WHERE x.dt = d.dt AND x.hr <= h.hr) AS devices
FROM (SELECT DISTINCT dt FROM dau) d
CROSS JOIN (SELECT lpad(CAST(i AS VARCHAR), 2, '0') AS hr FROM range(24) t(i)) h
""")


def area_channel_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices over the whole span by region and channel, with region
    subtotals (level 1) and the grand total (level 2)."""
    rows = entries(spark, tables_dir, distinct=False).select("mid", "ar", "ch").distinct()
    rows = rows.join(read_areas(spark, tables_dir).select("ar", "region"), on="ar", how="left")
    rolled = rows.rollup("region", "ch").agg(F.count_distinct("mid").alias("devices"), F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select(level.alias("level"), "region", "ch", "devices")


AREA_CHANNEL_ROLLUP_SQL = with_parsed("""
, tagged AS (SELECT e.mid, a.region, e.ch FROM entries e LEFT JOIN areas a ON a.ar = e.ar)
SELECT 0 AS level, region, ch, count(DISTINCT mid) AS devices FROM tagged GROUP BY region, ch
UNION ALL SELECT 1, region, NULL, count(DISTINCT mid) FROM tagged GROUP BY region
UNION ALL SELECT 2, NULL, NULL, count(DISTINCT mid) FROM tagged
""")


def next_day_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each day's devices active again the next calendar day."""
    days = shared(device_days(spark, tables_dir))
    returned = days.select(F.date_sub(F.to_date("dt"), 1).cast("string").alias("dt"), "mid")
    flagged = days.join(returned.withColumn("back", F.lit(1)), on=["dt", "mid"], how="left")
    per_day = flagged.groupBy("dt").agg(F.count(F.lit(1)).alias("active"), F.count("back").alias("retained"))
    next_active = days.select(F.date_sub(F.to_date("dt"), 1).cast("string").alias("dt")).distinct()
    return (per_day.join(next_active, on="dt", how="left_semi")
            .select("dt", "active", "retained", (F.col("retained") / F.col("active")).alias("rate")))


NEXT_DAY_RETENTION_SQL = with_parsed("""
, dd AS (SELECT DISTINCT dt, mid FROM entries)
SELECT a.dt, count(*) AS active, count(b.mid) AS retained, count(b.mid) / count(*) AS rate
FROM dd a LEFT JOIN dd b ON b.mid = a.mid AND CAST(b.dt AS DATE) = CAST(a.dt AS DATE) + 1
WHERE EXISTS (SELECT 1 FROM dd c WHERE CAST(c.dt AS DATE) = CAST(a.dt AS DATE) + 1)
GROUP BY a.dt
""")


def retention_cohort_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the devices first seen on a day, how many are active 0-7 days later."""
    days = shared(device_days(spark, tables_dir))
    first = days.groupBy("mid").agg(F.min("dt").alias("cohort_day"))
    offsets = (days.join(first, on="mid")
               .select("cohort_day", F.datediff(F.to_date("dt"), F.to_date("cohort_day")).alias("day_offset"))
               .where(F.col("day_offset") <= 7))
    active = offsets.groupBy("cohort_day", "day_offset").agg(F.count(F.lit(1)).alias("active"))
    sizes = first.groupBy("cohort_day").agg(F.count(F.lit(1)).alias("cohort_size"))
    last_day = days.select(F.max("dt")).scalar()
    grid = sizes.select("cohort_day", "cohort_size", F.explode(F.sequence(F.lit(0), F.lit(7))).alias("day_offset"))
    grid = grid.where(F.date_add(F.to_date("cohort_day"), F.col("day_offset")) <= F.to_date(last_day))
    return (grid.join(active, on=["cohort_day", "day_offset"], how="left")
            .select("cohort_day", F.col("day_offset").cast("int").alias("day_offset"), "cohort_size",
                    F.coalesce(F.col("active"), F.lit(0)).cast("bigint").alias("active")))


RETENTION_COHORT_7D_SQL = with_parsed("""
, dd AS (SELECT DISTINCT dt, mid FROM entries),
first AS (SELECT mid, min(dt) AS cohort_day FROM dd GROUP BY mid),
sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM first GROUP BY cohort_day),
grid AS (SELECT s.cohort_day, CAST(o.i AS INTEGER) AS day_offset, s.cohort_size FROM sizes s CROSS JOIN range(8) o(i)
         WHERE CAST(s.cohort_day AS DATE) + CAST(o.i AS INTEGER) <= (SELECT max(CAST(dt AS DATE)) FROM dd))
SELECT g.cohort_day, g.day_offset, g.cohort_size,
       (SELECT count(*) FROM first f JOIN dd ON dd.mid = f.mid
        WHERE f.cohort_day = g.cohort_day AND CAST(dd.dt AS DATE) = CAST(g.cohort_day AS DATE) + g.day_offset) AS active
FROM grid g
""")


def new_devices_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    first = device_days(spark, tables_dir).groupBy("mid").agg(F.min("dt").alias("dt"))
    return first.groupBy("dt").agg(F.count(F.lit(1)).alias("new_devices"))


NEW_DEVICES_BY_DAY_SQL = with_parsed("""
SELECT dt, count(*) AS new_devices FROM (SELECT mid, min(dt) AS dt FROM entries GROUP BY mid) GROUP BY dt
""")


def entries_per_device_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session entries per (dt, mid), copies of a position counted once."""
    return entries(spark, tables_dir).groupBy("dt", "mid").agg(F.count(F.lit(1)).alias("entries"))


ENTRIES_PER_DEVICE_DAY_SQL = with_parsed("SELECT dt, mid, count(*) AS entries FROM entries GROUP BY dt, mid")


def device_active_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: first and last active day, active days and entries."""
    per_day = entries_per_device_day(spark, tables_dir)
    return per_day.groupBy("mid").agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"),
        F.count(F.lit(1)).alias("active_days"), F.sum("entries").alias("entries"))


DEVICE_ACTIVE_DAYS_SQL = with_parsed("""
SELECT mid, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt) AS active_days, count(*) AS entries
FROM entries GROUP BY mid
""")


def top_devices_by_entries(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per day, the ``k`` devices with the most entries (ties by mid).

    The rank filter lets Spark keep only the top ``k`` per day inside each
    task before the shuffle (window group limit), so a day's whole device
    list never meets in one task.
    """
    per_day = entries_per_device_day(spark, tables_dir)
    order = Window.partitionBy("dt").orderBy(F.col("entries").desc(), F.col("mid").asc())
    ranked = per_day.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("dt", F.col("rank").cast("int"), "mid", "entries")


TOP_DEVICES_BY_ENTRIES_SQL = with_parsed("""
SELECT dt, CAST(rank AS INTEGER) AS rank, mid, entries FROM (
  SELECT dt, mid, entries, row_number() OVER (PARTITION BY dt ORDER BY entries DESC, mid) AS rank
  FROM (SELECT dt, mid, count(*) AS entries FROM entries GROUP BY dt, mid)) WHERE rank <= 10
""")


def users_multi_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose session entries on one day come from two or more devices."""
    rows = entries(spark, tables_dir, distinct=False).where(F.col("uid").isNotNull())
    per_user = rows.groupBy("dt", "uid").agg(F.count_distinct("mid").alias("devices"))
    return per_user.where(F.col("devices") >= 2)


USERS_MULTI_DEVICE_SQL = with_parsed("""
SELECT dt, uid, count(DISTINCT mid) AS devices FROM entries WHERE uid IS NOT NULL
GROUP BY dt, uid HAVING count(DISTINCT mid) >= 2
""")


def retention_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day retention of each day's active devices, split by the channel
    of their first entry that day (null a group of its own). Days whose next
    calendar day has no entries give no rows, as in next_day_retention."""
    records = shared(dau(spark, tables_dir).select("dt", "mid", "ch"))
    returned = records.select(F.date_sub(F.to_date("dt"), 1).cast("string").alias("dt"), "mid").withColumn(
        "back", F.lit(1))
    flagged = records.join(returned, on=["dt", "mid"], how="left")
    per = flagged.groupBy("dt", "ch").agg(F.count(F.lit(1)).alias("active"), F.count("back").alias("retained"))
    next_active = records.select(F.date_sub(F.to_date("dt"), 1).cast("string").alias("dt")).distinct()
    return (per.join(next_active, on="dt", how="left_semi")
            .select("dt", "ch", "active", "retained", (F.col("retained") / F.col("active")).alias("rate")))


RETENTION_BY_CHANNEL_SQL = with_parsed("""
SELECT a.dt, a.ch, count(*) AS active, count(b.mid) AS retained, count(b.mid) / count(*) AS rate
FROM dau a LEFT JOIN dau b ON b.mid = a.mid AND CAST(b.dt AS DATE) = CAST(a.dt AS DATE) + 1
WHERE EXISTS (SELECT 1 FROM dau c WHERE CAST(c.dt AS DATE) = CAST(a.dt AS DATE) + 1)
GROUP BY a.dt, a.ch
""")


def hourly_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices with any valid record per event day and hour."""
    from daybook.plans.common import events

    rows = events(spark, tables_dir, distinct=False).where(F.col("mid").isNotNull())
    return rows.groupBy("dt", "hr").agg(F.count_distinct("mid").alias("devices"))


HOURLY_ACTIVE_DEVICES_SQL = with_parsed("""
SELECT dt, hr, count(DISTINCT mid) AS devices FROM events WHERE mid IS NOT NULL GROUP BY dt, hr
""")


def new_device_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per first-seen day and channel of the device's first entry that day:
    new devices, how many return within 7 days (an entry on any of the next
    seven calendar days) and the return rate."""
    records = shared(dau(spark, tables_dir).select("dt", "mid", "ch"))
    first = records.groupBy("mid").agg(F.min("dt").alias("dt"))
    cohort = first.join(records, on=["mid", "dt"])
    later = records.select("mid", F.col("dt").alias("later_dt"))
    back = (cohort.join(later, on="mid")
            .where(F.datediff(F.to_date("later_dt"), F.to_date("dt")).between(1, 7))
            .select("mid").distinct().withColumn("returned", F.lit(1)))
    per = cohort.join(back, on="mid", how="left").groupBy("dt", "ch").agg(
        F.count(F.lit(1)).alias("new_devices"), F.count("returned").alias("returned_7d"))
    return per.select(F.col("dt").alias("first_dt"), "ch", "new_devices", "returned_7d",
                      (F.col("returned_7d") / F.col("new_devices")).alias("rate"))


NEW_DEVICE_CHANNELS_SQL = with_parsed("""
, c AS (SELECT d.mid, d.dt, d.ch FROM dau d JOIN (SELECT mid, min(dt) AS dt FROM dau GROUP BY mid) f USING (mid, dt)),
r AS (SELECT DISTINCT c.mid FROM c JOIN dau d ON d.mid = c.mid
      WHERE CAST(d.dt AS DATE) - CAST(c.dt AS DATE) BETWEEN 1 AND 7)
SELECT c.dt AS first_dt, c.ch, count(*) AS new_devices, count(r.mid) AS returned_7d, count(r.mid) / count(*) AS rate
FROM c LEFT JOIN r ON r.mid = c.mid GROUP BY c.dt, c.ch
""")
