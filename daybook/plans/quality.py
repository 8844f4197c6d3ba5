"""Delivery delay and device clock checks on valid log records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.timefmt import utc_day
from daybook.plans.common import parsed_log
from daybook.plans.sql import with_parsed

HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def _valid_with_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records, one per position, with ingest_dt and lag_ms = ingest - event time."""
    rows = parsed_log(spark, tables_dir).where(F.col("ok"))
    return rows.select("mid", "ts", utc_day(F.col("ingest_ts")).alias("ingest_dt"),
                       (F.unix_millis(F.col("ingest_ts")) - F.col("ts")).alias("lag_ms"))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingest day: valid records, those later than 1 h and 25 h, and those
    more than an hour ahead of the ingest time."""
    rows = _valid_with_lag(spark, tables_dir)
    lag = F.col("lag_ms")
    return rows.groupBy("ingest_dt").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(lag > HOUR_MS, 1)).alias("late_1h"),
        F.count(F.when(lag > 25 * HOUR_MS, 1)).alias("late_25h"),
        F.count(F.when(lag < -HOUR_MS, 1)).alias("ahead"),
    )


_LAG_SQL = """
, lagged AS (SELECT mid, strftime(ingest_ts, '%Y-%m-%d') AS ingest_dt, epoch_ms(ingest_ts) - ts AS lag_ms FROM events)
"""

LATE_ARRIVALS_SQL = with_parsed(_LAG_SQL + """
SELECT ingest_dt, count(*) AS records, count(*) FILTER (WHERE lag_ms > 3600000) AS late_1h,
       count(*) FILTER (WHERE lag_ms > 90000000) AS late_25h, count(*) FILTER (WHERE lag_ms < -3600000) AS ahead
FROM lagged GROUP BY ingest_dt
""")


def future_clock_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices with records whose event time is more than a day after ingest."""
    rows = _valid_with_lag(spark, tables_dir).where(F.col("mid").isNotNull() & (F.col("lag_ms") < -DAY_MS))
    return rows.groupBy("mid").agg(F.count(F.lit(1)).alias("records_ahead"),
                                   F.max(-F.col("lag_ms")).alias("max_ahead_ms"))


FUTURE_CLOCK_DEVICES_SQL = with_parsed(_LAG_SQL + """
SELECT mid, count(*) AS records_ahead, max(-lag_ms) AS max_ahead_ms FROM lagged
WHERE mid IS NOT NULL AND lag_ms < -86400000 GROUP BY mid
""")


def ingest_lag_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile of delivery delay per ingest day.

    ``percentile_approx`` keeps a mergeable quantile summary per group with
    rank error about 1/accuracy, well inside one percent.
    """
    rows = _valid_with_lag(spark, tables_dir)
    q = F.percentile_approx("lag_ms", [0.5, 0.99], accuracy)
    return rows.groupBy("ingest_dt").agg(F.count(F.lit(1)).alias("records"), q.alias("q")).select(
        "ingest_dt", "records", F.col("q")[0].cast("double").alias("p50_ms"), F.col("q")[1].cast("double").alias("p99_ms"))
