"""Small column functions on made-up values."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from daybook.functions.timefmt import day_hour, utc_day
from daybook.operators.search import select_fields


def _ms(text: str) -> int:
    return int(datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp() * 1000)


def test_daylight_saving_days_follow_the_local_clock(spark):
    stamps = ["2024-03-10T06:59:59.999", "2024-03-10T07:00:00", "2024-11-03T05:30:00", "2024-11-03T06:30:00"]
    df = spark.createDataFrame([(_ms(s),) for s in stamps], "ts BIGINT")
    dt, hr = day_hour(F.col("ts"), "America/New_York")
    got = [(r["dt"], r["hr"]) for r in df.select(dt.alias("dt"), hr.alias("hr")).collect()]
    # 02:00 does not exist on the spring day; 01:00 occurs twice on the autumn day.
    assert got == [("2024-03-10", "01"), ("2024-03-10", "03"), ("2024-11-03", "01"), ("2024-11-03", "01")]


def test_utc_day_of_a_timestamp(spark):
    df = spark.createDataFrame([(datetime(2025, 3, 3, 23, 59, 59, tzinfo=timezone.utc),)], "t TIMESTAMP")
    assert df.select(utc_day(F.col("t")).alias("d")).first()["d"] == "2025-03-03"


def test_select_fields(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "id INT, name STRING, score DOUBLE")
    assert select_fields(df, ["name", "score"]).columns == ["name", "score"]
    assert select_fields(df, None, ["id"]).columns == ["name", "score"]


def test_hour_does_not_follow_the_session_zone(spark):
    from daybook.functions.timefmt import day_hour

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:  # 2025-03-09T02:30:00Z; this wall-clock hour does not exist in Los Angeles
        row = spark.sql("SELECT 1741487400123 AS ms").select(*day_hour(F.col("ms"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("2025-03-09", "02")


def test_tokens_are_cut_before_lower_case(spark):
    from daybook.functions.text import has_any_token

    rows = spark.createDataFrame([("İred",), ("a Red b",)], "name STRING")
    assert [r[0] for r in rows.select(has_any_token(F.col("name"), "red")).collect()] == [False, True]


def test_text_after_the_object_is_not_json(spark):
    from daybook.functions.logparse import parse_log

    # Made-up broken messages.
    good = '{"common": {"mid": "m} x"}, "ts": 5, "start": {}}'
    texts = [good, good + " xyz", good + good, good + "," + good, '{"common": {}, "ts": NaN}']
    rows = parse_log(spark.createDataFrame([(t,) for t in texts], "value STRING"), "value", "p")
    assert [r[0] for r in rows.select("p.reason").collect()] == [None] + ["not_json"] * 4
