"""Shared inputs of the plans: parsed records, events, entries, DAU records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.operators.events import distinct_records, parse_records, session_entries, valid_events
from daybook.operators.firsts import first_per_key
from daybook.sources.tables import DAU_COLUMNS, read_log_records

WINNER_ORDER = ["ts", "partition", "offset"]
WINNER_PAYLOAD = ["uid", "ar", "ch", "vc", "hr"]


def parsed_log(spark: SparkSession, tables_dir: str, keep_value: bool = False, distinct: bool = True) -> DataFrame:
    """Parsed records of the log topic; one row per position when ``distinct``."""
    parsed = parse_records(read_log_records(spark, tables_dir), keep_value=keep_value)
    return distinct_records(parsed) if distinct else parsed


def events(spark: SparkSession, tables_dir: str, tz: str = "UTC", distinct: bool = True) -> DataFrame:
    return valid_events(parsed_log(spark, tables_dir, distinct=distinct), tz)


def entries(spark: SparkSession, tables_dir: str, tz: str = "UTC", distinct: bool = True) -> DataFrame:
    """Session entries with dt and hr.

    ``distinct=False`` skips the position dedup; use it only where copies
    cannot change the answer (distinct devices, first entry per key).
    """
    return session_entries(events(spark, tables_dir, tz, distinct=distinct))


def dau_from_entries(entry_rows: DataFrame) -> DataFrame:
    """First entry per (dt, mid) by (ts, partition, offset), as the DAU record."""
    return first_per_key(entry_rows, ["dt", "mid"], WINNER_ORDER, WINNER_PAYLOAD).select(*DAU_COLUMNS)


def dau(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    # Exact copies of a record cannot change a minimum, so no dedup shuffle.
    return dau_from_entries(entries(spark, tables_dir, tz, distinct=False))


def device_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (dt, mid) of session entries."""
    return entries(spark, tables_dir, distinct=False).select("dt", "mid").distinct()


def shared(df: DataFrame) -> DataFrame:
    """Materialise a narrow intermediate that a report reads more than once.

    The logs are parsed once; the result (far smaller than the raw text) is
    written to the shared checkpoint folder, and every branch of the report
    reads it from there, also after an executor is lost.
    """
    from daybook.operators.graph import frozen
    from daybook.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return frozen(df)
