"""Event day and hour from epoch milliseconds, independent of the session zone.

The reference host formatted ``yyyy-MM-dd HH`` in its own zone. Here the zone
is an explicit argument (default UTC): the UTC wall clock is built as a
TIMESTAMP_NTZ from whole days plus milliseconds, then ``convert_timezone``
moves it to the requested IANA zone, so daylight-saving days of 23 or 25 hours
follow the local clock and the result never depends on
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def utc_wall_clock(ms: Column) -> Column:
    """TIMESTAMP_NTZ holding the UTC wall-clock time of epoch milliseconds."""
    day = F.floor(ms / F.lit(MS_PER_DAY)).cast("int")
    midnight = F.date_from_unix_date(day).cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", F.pmod(ms, F.lit(MS_PER_DAY)), midnight)


def local_wall_clock(ms: Column, tz: str = "UTC") -> Column:
    wall = utc_wall_clock(ms)
    if tz.upper() == "UTC":
        return wall
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), wall)


def day_hour(ms: Column, tz: str = "UTC") -> tuple[Column, Column]:
    """(dt 'yyyy-MM-dd', hr 'HH') of epoch milliseconds in zone ``tz``."""
    wall = local_wall_clock(ms, tz)
    # date_format would move the wall clock into the session zone.
    return wall.cast("date").cast("string"), F.lpad(F.hour(wall).cast("string"), 2, "0")


def utc_day(ts: Column) -> Column:
    """'yyyy-MM-dd' of a TIMESTAMP in UTC, whatever the session zone."""
    day = F.floor(F.unix_millis(ts) / F.lit(MS_PER_DAY)).cast("int")
    return F.date_from_unix_date(day).cast("string")
