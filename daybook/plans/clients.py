"""Client behaviour reports: pages, funnels, sessions, displays and actions,
errors, app starts and opening ads, device attributes and the client's own
new-device flag.

Each report reads the members it needs from the raw text of valid records
with its own narrow ``from_json``, then drops the text; landed copies of a
position are removed only from these narrow rows (or not at all where copies
cannot change the answer), so raw messages never cross a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.logparse import json_text
from daybook.plans.common import shared
from daybook.plans.sql import with_parsed

# Members not needed by the DAU path, read only by these reports. Error
# messages are not read, only the error code, so long texts are skipped.
CLIENT_SCHEMA = ("common STRUCT<is_new STRING>, page STRUCT<page_id STRING>, err STRUCT<error_code STRING>, "
                 "start STRUCT<entry STRING, loading_time STRING>")


def _with_client_fields(rows: DataFrame) -> DataFrame:
    """Rows with page_id, is_new, has_err, is_start, start_entry and
    loading_ms read from ``value`` (the parse of the DAU path stays narrow)."""
    raw = rows.withColumn("_c", F.from_json(F.col("value"), CLIENT_SCHEMA, {"allowSingleQuotes": "false"}))
    return raw.select(
        "*", F.col("_c.page.page_id").alias("page_id"), F.col("_c.common.is_new").alias("is_new"),
        F.col("_c.err").isNotNull().alias("has_err"), F.col("_c.start").isNotNull().alias("is_start"),
        F.col("_c.start.entry").alias("start_entry"),
        F.col("_c.start.loading_time").try_cast("bigint").alias("loading_ms"),
    ).drop("_c")


def _valid_with_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records with dt, hr and the raw text; copies of a position are
    still present (see ``_one_per_position``)."""
    from daybook.operators.events import parse_records, valid_events
    from daybook.sources.tables import read_log_records

    return valid_events(parse_records(read_log_records(spark, tables_dir), keep_value=True))


def _one_per_position(rows: DataFrame, *columns: str) -> DataFrame:
    """The narrow ``columns`` of ``rows``, one row per topic position."""
    return rows.select("partition", "offset", *columns).dropDuplicates(["partition", "offset"])


def page_views_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day and page: page views (one per topic position) and the
    distinct devices that viewed it."""
    rows = _with_client_fields(_valid_with_value(spark, tables_dir).where(F.col("has_page")))
    rows = _one_per_position(rows, "dt", "page_id", "mid")
    return rows.groupBy("dt", "page_id").agg(F.count(F.lit(1)).alias("views"),
                                             F.count_distinct("mid").alias("devices"))


PAGE_VIEWS_BY_DAY_SQL = with_parsed("""
SELECT dt, try(json_extract_string(value, '$.page.page_id')) AS page_id, count(*) AS views,
       count(DISTINCT mid) AS devices
FROM events WHERE has_page GROUP BY ALL
""")


def new_flag_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day: devices first seen that day in the session entries,
    devices sending the client's new-device flag ('1') that day, how many are
    both, and how many flagged devices had entries on an earlier day."""
    valid = _with_client_fields(_valid_with_value(spark, tables_dir)).where(F.col("mid").isNotNull())
    valid = shared(valid.select("dt", "mid", "is_entry", "is_new"))
    first = (valid.where(F.col("is_entry")).groupBy("mid").agg(F.min("dt").alias("first_dt")))
    flagged = valid.where(F.col("is_new") == "1").select("dt", "mid").distinct()
    flagged = flagged.join(first, on="mid", how="left")
    per_flag = flagged.groupBy("dt").agg(
        F.count(F.lit(1)).alias("flagged_new"),
        F.count(F.when(F.col("first_dt") == F.col("dt"), 1)).alias("both"),
        F.count(F.when(F.col("first_dt") < F.col("dt"), 1)).alias("flagged_but_seen"))
    per_first = first.groupBy(F.col("first_dt").alias("dt")).agg(F.count(F.lit(1)).alias("first_seen"))
    out = per_first.join(per_flag, on="dt", how="full_outer")
    return out.select("dt", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                              for c in ["first_seen", "flagged_new", "both", "flagged_but_seen"]])


NEW_FLAG_AGREEMENT_SQL = with_parsed("""
, flags AS (SELECT DISTINCT dt, mid FROM events
            WHERE mid IS NOT NULL AND try(json_extract_string(value, '$.common.is_new')) = '1'),
firsts AS (SELECT mid, min(dt) AS first_dt FROM entries GROUP BY mid),
per_flag AS (SELECT f.dt, count(*) AS flagged_new, count(*) FILTER (WHERE s.first_dt = f.dt) AS both,
                    count(*) FILTER (WHERE s.first_dt < f.dt) AS flagged_but_seen
             FROM flags f LEFT JOIN firsts s ON s.mid = f.mid GROUP BY f.dt),
per_first AS (SELECT first_dt AS dt, count(*) AS first_seen FROM firsts GROUP BY first_dt)
SELECT coalesce(a.dt, b.dt) AS dt, coalesce(a.first_seen, 0) AS first_seen, coalesce(b.flagged_new, 0) AS flagged_new,
       coalesce(b.both, 0) AS both, coalesce(b.flagged_but_seen, 0) AS flagged_but_seen
FROM per_first a FULL OUTER JOIN per_flag b ON a.dt = b.dt
""")


def error_rate_by_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day and app version: valid records, those carrying an error
    object, and the error rate, to spot a bad release."""
    rows = _one_per_position(_with_client_fields(_valid_with_value(spark, tables_dir)), "dt", "vc", "has_err")
    per = rows.groupBy("dt", "vc").agg(F.count(F.lit(1)).alias("records"),
                                       F.count(F.when(F.col("has_err"), 1)).alias("errors"))
    return per.withColumn("error_rate", F.col("errors") / F.col("records"))


ERROR_RATE_BY_VERSION_SQL = with_parsed("""
SELECT dt, vc, count(*) AS records, count(*) FILTER (WHERE try(json_type(value, '$.err')) = 'OBJECT') AS errors,
       count(*) FILTER (WHERE try(json_type(value, '$.err')) = 'OBJECT') / count(*) AS error_rate
FROM events GROUP BY ALL
""")


def start_loading_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App starts per event day and entry kind (icon, notice, install, ...),
    with the average and largest loading time in milliseconds."""
    rows = _with_client_fields(_valid_with_value(spark, tables_dir)).where(F.col("is_start"))
    rows = _one_per_position(rows, "dt", "start_entry", "loading_ms")
    return rows.groupBy("dt", "start_entry").agg(
        F.count(F.lit(1)).alias("starts"), F.avg("loading_ms").alias("avg_loading_ms"),
        F.max("loading_ms").alias("max_loading_ms"))


START_LOADING_BY_DAY_SQL = with_parsed("""
SELECT dt, try(json_extract_string(value, '$.start.entry')) AS start_entry, count(*) AS starts,
       avg(TRY_CAST(try(json_extract_string(value, '$.start.loading_time')) AS BIGINT)) AS avg_loading_ms,
       max(TRY_CAST(try(json_extract_string(value, '$.start.loading_time')) AS BIGINT)) AS max_loading_ms
FROM events WHERE try(json_type(value, '$.start')) = 'OBJECT' GROUP BY ALL
""")


def dau_by_os_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily active devices per operating system and brand, both taken from
    each device's first session entry of the day (as the DAU record)."""
    from daybook.operators.events import parse_records, session_entries, valid_events
    from daybook.operators.firsts import first_per_key
    from daybook.sources.tables import read_log_records

    entries = session_entries(valid_events(parse_records(read_log_records(spark, tables_dir), keep_value=True)))
    device = F.from_json(F.col("value"), "common STRUCT<os STRING, ba STRING>", {"allowSingleQuotes": "false"})
    entries = entries.withColumn("_d", device).select("dt", "mid", "ts", "partition", "offset",
                                                      F.col("_d.common.os").alias("os"),
                                                      F.col("_d.common.ba").alias("ba"))
    firsts = first_per_key(entries, ["dt", "mid"], ["ts", "partition", "offset"], ["os", "ba"])
    return firsts.groupBy("dt", "os", "ba").agg(F.count(F.lit(1)).alias("devices"))


DAU_BY_OS_BRAND_SQL = with_parsed("""
SELECT dt, os, ba, count(*) AS devices FROM (
  SELECT dt, mid, try(json_extract_string(value, '$.common.os')) AS os,
         try(json_extract_string(value, '$.common.ba')) AS ba FROM entries
  QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts, partition, "offset") = 1)
GROUP BY ALL
""")


def session_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and event day, each session: its number (1, 2, ... in order
    of entries), start time, pages viewed and summed page durations.

    A session runs from a session entry to the next entry of the same device
    and day, in (ts, partition, offset) order; page views before a day's
    first entry continue an earlier session and are not counted. Sessions
    are numbered inside (device, day, hour) blocks plus a prefix count of
    entries from the earlier hours (at most 24 rows per device and day), so
    a very active device never puts its whole day in one task.
    """
    from pyspark.sql import Window

    rows = _valid_with_value(spark, tables_dir).where(F.col("has_page") & F.col("mid").isNotNull())
    timed = F.from_json(F.col("value"), "page STRUCT<during_time STRING>", {"allowSingleQuotes": "false"})
    rows = rows.select("dt", "hr", "mid", "ts", "partition", "offset", F.col("is_entry").cast("int").alias("e"),
                       timed["page"]["during_time"].try_cast("bigint").alias("during_ms"))
    rows = shared(rows.dropDuplicates(["partition", "offset"]))
    blocks = rows.groupBy("mid", "dt", "hr").agg(F.sum("e").alias("n"))
    earlier = Window.partitionBy("mid", "dt").orderBy("hr").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("mid", "dt", "hr", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("prior"))
    inside = (Window.partitionBy("mid", "dt", "hr").orderBy("ts", "partition", "offset")
              .rowsBetween(Window.unboundedPreceding, 0))
    numbered = rows.withColumn("within", F.sum("e").over(inside)).join(blocks, on=["mid", "dt", "hr"])
    numbered = numbered.withColumn("session", (F.col("prior") + F.col("within")).cast("int"))
    return (numbered.where(F.col("session") > 0).groupBy("dt", "mid", "session")
            .agg(F.min("ts").alias("start_ts"), F.count(F.lit(1)).alias("pages"),
                 F.sum("during_ms").alias("during_ms")))


SESSION_LENGTHS_SQL = with_parsed("""
SELECT dt, mid, session, min(ts) AS start_ts, count(*) AS pages, sum(during_ms) AS during_ms FROM (
  SELECT dt, mid, ts, TRY_CAST(try(json_extract_string(value, '$.page.during_time')) AS BIGINT) AS during_ms,
         CAST(sum(CAST(is_entry AS INTEGER)) OVER (PARTITION BY mid, dt ORDER BY ts, partition, "offset"
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session
  FROM events WHERE has_page AND mid IS NOT NULL)
WHERE session > 0 GROUP BY dt, mid, session
""")


# The purchase path, in order.
FUNNEL_PAGES = ["home", "good_detail", "cart", "payment"]


def page_funnel_by_day(spark: SparkSession, tables_dir: str, pages: list[str] | None = None) -> DataFrame:
    """Per event day, devices that reached each page of a path in order.

    For each device and day, step 1 is its first view of the first page;
    step k is its first view of page k after step k-1, in (ts, partition,
    offset) order. Each step is a partial minimum per (dt, mid) joined to the
    previous step (one row per key), so no device's day is gathered in one
    task. Columns: dt, step (1-based), page, devices.
    """
    pages = pages or FUNNEL_PAGES
    rows = _with_client_fields(_valid_with_value(spark, tables_dir)).where(
        F.col("has_page") & F.col("mid").isNotNull() & F.col("page_id").isin(*pages))
    rows = shared(rows.select("dt", "mid", "page_id", F.struct("ts", "partition", "offset").alias("pos")))
    key = ["dt", "mid"]
    reached = rows.where(F.col("page_id") == pages[0]).groupBy(*key).agg(F.min("pos").alias("at"))
    counts = [reached.groupBy("dt").agg(F.count(F.lit(1)).alias("devices")).withColumn("step", F.lit(1))]
    for step, page in enumerate(pages[1:], start=2):
        later = rows.where(F.col("page_id") == page).join(reached, on=key).where(F.col("pos") > F.col("at"))
        reached = later.groupBy(*key).agg(F.min("pos").alias("at"))
        counts.append(reached.groupBy("dt").agg(F.count(F.lit(1)).alias("devices")).withColumn("step", F.lit(step)))
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    names = F.array(*[F.lit(p) for p in pages])
    return out.select("dt", F.col("step").cast("int").alias("step"), names[F.col("step") - 1].alias("page"), "devices")


PAGE_FUNNEL_BY_DAY_SQL = with_parsed("""
, v AS (SELECT dt, mid, try(json_extract_string(value, '$.page.page_id')) AS page_id, ts, partition, "offset"
        FROM events WHERE has_page AND mid IS NOT NULL),
s1 AS (SELECT dt, mid, min((ts, partition, "offset")) AS at FROM v WHERE page_id = 'home' GROUP BY dt, mid),
s2 AS (SELECT v.dt, v.mid, min((v.ts, v.partition, v."offset")) AS at FROM v JOIN s1 USING (dt, mid)
       WHERE v.page_id = 'good_detail' AND (v.ts, v.partition, v."offset") > s1.at GROUP BY v.dt, v.mid),
s3 AS (SELECT v.dt, v.mid, min((v.ts, v.partition, v."offset")) AS at FROM v JOIN s2 USING (dt, mid)
       WHERE v.page_id = 'cart' AND (v.ts, v.partition, v."offset") > s2.at GROUP BY v.dt, v.mid),
s4 AS (SELECT v.dt, v.mid, min((v.ts, v.partition, v."offset")) AS at FROM v JOIN s3 USING (dt, mid)
       WHERE v.page_id = 'payment' AND (v.ts, v.partition, v."offset") > s3.at GROUP BY v.dt, v.mid)
SELECT dt, 1 AS step, 'home' AS page, count(*) AS devices FROM s1 GROUP BY dt
UNION ALL SELECT dt, 2, 'good_detail', count(*) FROM s2 GROUP BY dt
UNION ALL SELECT dt, 3, 'cart', count(*) FROM s3 GROUP BY dt
UNION ALL SELECT dt, 4, 'payment', count(*) FROM s4 GROUP BY dt
""")


DISPLAYS_SCHEMA = "displays ARRAY<STRUCT<display_type STRING, item STRING, item_type STRING>>"


def display_impressions_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day and displayed item (type, item, display kind):
    impressions from the ``displays`` arrays of valid page logs, and the
    distinct devices that saw them. Each array element is one impression;
    copies of a record count once."""
    rows = _valid_with_value(spark, tables_dir).where(F.col("has_page"))
    shown = F.from_json(F.col("value"), DISPLAYS_SCHEMA, {"allowSingleQuotes": "false"})["displays"]
    items = rows.select("partition", "offset", "dt", "mid", F.posexplode(shown).alias("i", "d"))
    items = items.dropDuplicates(["partition", "offset", "i"])
    return (items.groupBy("dt", F.col("d.item_type").alias("item_type"), F.col("d.item").alias("item"),
                          F.col("d.display_type").alias("display_type"))
            .agg(F.count(F.lit(1)).alias("impressions"), F.count_distinct("mid").alias("devices")))


DISPLAY_IMPRESSIONS_BY_DAY_SQL = with_parsed("""
SELECT dt, d.item_type AS item_type, d.item AS item, d.display_type AS display_type, count(*) AS impressions,
       count(DISTINCT mid) AS devices
FROM (SELECT dt, mid, unnest(from_json(json_extract(value, '$.displays'),
        '[{"display_type":"VARCHAR","item":"VARCHAR","item_type":"VARCHAR"}]')) AS d
      FROM events WHERE has_page AND try(json_type(value, '$.displays')) = 'ARRAY')
GROUP BY ALL
""")


# Device attributes whose changes are tracked.
SHOWN_SCHEMA = "displays VARIANT, page STRUCT<page_id VARIANT, item VARIANT>"


def display_open_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day and kind of display: items shown, how many of them the
    same device opened later that day (a detail view of the item), and the
    rate. Each showing counts anew; copies of a record count once."""
    rows = _valid_with_value(spark, tables_dir).where(F.col("mid").isNotNull())
    rows = rows.withColumn("_c", F.from_json("value", SHOWN_SCHEMA, {"allowSingleQuotes": "false"}))

    def member(d: Column, name: str) -> Column:
        return json_text(F.try_variant_get(d, f"$.{name}", "variant")).alias(name)

    displays = F.filter(F.try_variant_get("_c.displays", "$", "array<variant>"),
                        lambda d: F.schema_of_variant(d).startswith("OBJECT"))
    rows = rows.withColumn("shown", F.transform(displays, lambda d: F.struct(member(d, "display_type"), member(d, "item"))))
    rows = rows.withColumn("viewed", F.when(json_text(F.col("_c.page.page_id")) == "good_detail", json_text(F.col("_c.page.item"))))
    # Filtered only after the shuffle: before it, the filter would parse every message again.
    rows = _one_per_position(rows, "dt", "mid", "ts", "shown", "viewed")
    rows = shared(rows.where((F.size("shown") > 0) | F.col("viewed").isNotNull()))
    # The last view alone tells whether any view came after a showing.
    views = (rows.where(F.col("viewed").isNotNull()).groupBy("dt", "mid", F.col("viewed").alias("item"))
             .agg(F.max("ts").alias("last_view")))
    shown = rows.select("dt", "mid", "ts", F.explode("shown").alias("d")).select("dt", "mid", "ts", "d.*")
    counts = shown.join(views, ["dt", "mid", "item"], "left").groupBy("dt", "display_type").agg(
        F.count(F.lit(1)).alias("impressions"), F.count(F.when(F.col("last_view") > F.col("ts"), 1)).alias("opened"))
    return counts.withColumn("open_rate", F.col("opened") / F.col("impressions"))


DISPLAY_OPEN_RATE_SQL = with_parsed("""
, views AS (
  SELECT dt, mid, json_extract_string(value, '$.page.item') AS item, max(ts) AS last_view FROM events
  WHERE mid IS NOT NULL AND has_page AND json_extract_string(value, '$.page.page_id') = 'good_detail'
    AND json_type(value, '$.page.item') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
  GROUP BY ALL),
elements AS (
  SELECT dt, mid, ts, unnest(json_extract(value, '$.displays[*]')) AS d FROM events
  WHERE mid IS NOT NULL AND json_type(value, '$.displays') = 'ARRAY'),
shown AS (
  SELECT dt, mid, ts,
    CASE WHEN json_type(d, '$.item') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract_string(d, '$.item') END AS item,
    CASE WHEN json_type(d, '$.display_type') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
         THEN json_extract_string(d, '$.display_type') END AS display_type
  FROM elements WHERE json_type(d) = 'OBJECT')
SELECT s.dt, display_type, count(*) AS impressions, count(*) FILTER (WHERE last_view > s.ts) AS opened,
       count(*) FILTER (WHERE last_view > s.ts) / count(*) AS open_rate
FROM shown s LEFT JOIN views v ON v.dt = s.dt AND v.mid = s.mid AND v.item = s.item GROUP BY ALL
""")


TRACKED_FIELDS = ["uid", "vc", "ar"]


def device_attribute_changes(spark: SparkSession, tables_dir: str, block_ms: int = 600_000) -> DataFrame:
    """Each change of a device's user, app version or area from its previous
    valid record, in (ts, partition, offset) order: mid, dt and ts of the
    changing record, the field, its old and new value (nulls compared as
    values, so a login from no user to a user is a change).

    Records are compared inside short blocks of a device's time with ``lag``;
    each block's first record is compared with the previous block's last one
    through a table with one row per device and block. So no task orders a
    device's whole day, however many records it sends.
    """
    from pyspark.sql import Window

    rows = _valid_with_value(spark, tables_dir).where(F.col("mid").isNotNull())
    rows = shared(rows.select("mid", "dt", "ts", "partition", "offset", *TRACKED_FIELDS,
                              F.floor(F.col("ts") / F.lit(block_ms)).alias("block")))
    order = ["ts", "partition", "offset"]
    inside = Window.partitionBy("mid", "block").orderBy(*order)
    within = rows.select("mid", "dt", "ts", *[F.col(c).alias(f"new_{c}") for c in TRACKED_FIELDS],
                         *[F.lag(c).over(inside).alias(f"old_{c}") for c in TRACKED_FIELDS],
                         (F.row_number().over(inside) > 1).alias("has_prev"))
    within = within.where(F.col("has_prev")).drop("has_prev")
    ends = rows.groupBy("mid", "block").agg(F.min(F.struct(*order, "dt", *TRACKED_FIELDS)).alias("first"),
                                            F.max(F.struct(*order, *TRACKED_FIELDS)).alias("last"))
    previous = Window.partitionBy("mid").orderBy("block")
    across = ends.select("mid", "first", F.lag("last").over(previous).alias("prev")).where(F.col("prev").isNotNull())
    across = across.select("mid", F.col("first.dt").alias("dt"), F.col("first.ts").alias("ts"),
                           *[F.col(f"first.{c}").alias(f"new_{c}") for c in TRACKED_FIELDS],
                           *[F.col(f"prev.{c}").alias(f"old_{c}") for c in TRACKED_FIELDS])
    pairs = within.unionByName(across)
    changes = [pairs.where(~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))).select(
        "mid", "dt", "ts", F.lit(c).alias("field"), F.col(f"old_{c}").alias("old_value"),
        F.col(f"new_{c}").alias("new_value")) for c in TRACKED_FIELDS]
    out = changes[0]
    for part in changes[1:]:
        out = out.unionByName(part)
    return out


DEVICE_ATTRIBUTE_CHANGES_SQL = with_parsed("""
, o AS (SELECT mid, dt, ts, uid, vc, ar,
               lag(uid) OVER w AS p_uid, lag(vc) OVER w AS p_vc, lag(ar) OVER w AS p_ar,
               row_number() OVER w AS n
        FROM events WHERE mid IS NOT NULL WINDOW w AS (PARTITION BY mid ORDER BY ts, partition, "offset"))
SELECT mid, dt, ts, 'uid' AS field, p_uid AS old_value, uid AS new_value FROM o WHERE n > 1 AND p_uid IS DISTINCT FROM uid
UNION ALL SELECT mid, dt, ts, 'vc', p_vc, vc FROM o WHERE n > 1 AND p_vc IS DISTINCT FROM vc
UNION ALL SELECT mid, dt, ts, 'ar', p_ar, ar FROM o WHERE n > 1 AND p_ar IS DISTINCT FROM ar
""")


def ad_open_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day and opening ad: app starts that showed it, how many
    skipped it (a positive ``open_ad_skip_ms``) and the average time it was
    shown (``open_ad_ms``)."""
    starts = _valid_with_value(spark, tables_dir)
    ad = F.from_json(F.col("value"), "start STRUCT<open_ad_id STRING, open_ad_ms STRING, open_ad_skip_ms STRING>",
                     {"allowSingleQuotes": "false"})["start"]
    rows = starts.select("partition", "offset", "dt", ad["open_ad_id"].alias("open_ad_id"),
                         ad["open_ad_ms"].try_cast("bigint").alias("ad_ms"),
                         ad["open_ad_skip_ms"].try_cast("bigint").alias("skip_ms")).where(F.col("open_ad_id").isNotNull())
    rows = rows.dropDuplicates(["partition", "offset"])
    return rows.groupBy("dt", "open_ad_id").agg(
        F.count(F.lit(1)).alias("starts"), F.count(F.when(F.col("skip_ms") > 0, 1)).alias("skipped"),
        F.avg("ad_ms").alias("avg_ad_ms"))


AD_OPEN_OUTCOMES_SQL = with_parsed("""
SELECT dt, open_ad_id, count(*) AS starts, count(*) FILTER (WHERE skip_ms > 0) AS skipped, avg(ad_ms) AS avg_ad_ms
FROM (SELECT dt, try(json_extract_string(value, '$.start.open_ad_id')) AS open_ad_id,
             TRY_CAST(try(json_extract_string(value, '$.start.open_ad_ms')) AS BIGINT) AS ad_ms,
             TRY_CAST(try(json_extract_string(value, '$.start.open_ad_skip_ms')) AS BIGINT) AS skip_ms
      FROM events WHERE try(json_type(value, '$.start')) = 'OBJECT')
WHERE open_ad_id IS NOT NULL GROUP BY ALL
""")


ACTIONS_SCHEMA = "actions ARRAY<STRUCT<action_id STRING, item STRING, item_type STRING>>"


def action_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day and action (favourite, cart add, ...): actions from the
    ``actions`` arrays of valid page logs and the distinct devices taking
    them. Each array element is one action; copies of a record count once."""
    rows = _valid_with_value(spark, tables_dir).where(F.col("has_page"))
    taken = F.from_json(F.col("value"), ACTIONS_SCHEMA, {"allowSingleQuotes": "false"})["actions"]
    items = rows.select("partition", "offset", "dt", "mid", F.posexplode(taken).alias("i", "a"))
    items = items.dropDuplicates(["partition", "offset", "i"])
    return (items.groupBy("dt", F.col("a.action_id").alias("action_id"))
            .agg(F.count(F.lit(1)).alias("actions"), F.count_distinct("mid").alias("devices")))


ACTION_COUNTS_BY_DAY_SQL = with_parsed("""
SELECT dt, a.action_id AS action_id, count(*) AS actions, count(DISTINCT mid) AS devices
FROM (SELECT dt, mid, unnest(from_json(json_extract(value, '$.actions'),
        '[{"action_id":"VARCHAR","item":"VARCHAR","item_type":"VARCHAR"}]')) AS a
      FROM events WHERE has_page AND try(json_type(value, '$.actions')) = 'ARRAY')
GROUP BY ALL
""")
