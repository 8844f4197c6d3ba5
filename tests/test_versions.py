"""Tables replaced by one switch, and the nightly jobs on them, over made-up logs."""

from datetime import datetime, timezone

import pytest

from daybook.operators.versions import VersionedTables
from daybook.plans import closing, refresh
from daybook.sources.tables import LOG_RECORD_SCHEMA
from tests.compare import assert_same
from tests.streamdata import T0, entry_json


def log(spark, *entries, first=0):
    rows = [(entry_json(mid, hour, uid), "ODS_BASE_LOG", 0, first + i, T0) for i, (mid, hour, uid) in enumerate(entries)]
    return spark.createDataFrame(rows, LOG_RECORD_SCHEMA)


def test_parts_change_only_by_the_switch(spark, tmp_path):
    def rows():
        return sorted(map(tuple, VersionedTables(spark, str(tmp_path)).read("t", "a INT").collect()))

    def write(*new):
        tables = VersionedTables(spark, str(tmp_path))
        tables.write("t", spark.createDataFrame(new, "a INT, part STRING"))
        return tables

    assert rows() == []
    write((1, "x"), (2, "y")).switch()
    stopped = write((3, "y"), (4, "z"))
    assert rows() == [(1, "x"), (2, "y")]
    assert sorted(map(tuple, stopped.read("t", "a INT", ["y", "z"]).collect())) == [(3, "y"), (4, "z")]
    write((5, "y")).switch()
    assert rows() == [(1, "x"), (5, "y")]


def test_late_records_change_other_days(spark, tmp_path, monkeypatch):
    path = str(tmp_path)
    first = log(spark, ("a", 25, "u1"), ("b", 26, None), ("a", 49, None))
    late = log(spark, ("a", 1, "u0"), ("a", 24, "earlier"), first=3)

    def counts(table):
        return {r["dt"]: tuple(r)[3:] for r in table.where("dimension = 'all'").collect()}

    assert counts(refresh.refresh_reports(spark, first, path)) == {"2024-01-02": (2, 2, 2, 1), "2024-01-03": (1, 1, 0, 0)}
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTables, "switch", lambda self: None)  # the run stops before its end
        refresh.refresh_reports(spark, late, path)
    want = {"2024-01-01": (1, 1, 1, 1), "2024-01-02": (2, 3, 1, 1), "2024-01-03": (1, 1, 0, 0)}
    for records in (late, late.unionByName(first), first.limit(0)):
        assert counts(refresh.refresh_reports(spark, records, path)) == want


def test_refresh_matches_reference_sql(spark, tables_dir, duck):
    assert_same(refresh.daily_report_refresh(spark, tables_dir), duck, refresh.DAILY_REPORT_SQL)


def test_closed_days_take_in_late_records(spark, tmp_path):
    path = str(tmp_path)

    def close(records, day, hour):
        at = int(datetime(2024, 1, day, hour, tzinfo=timezone.utc).timestamp() * 1000)
        return sorted((r["dt"], r["mid"], r["uid"]) for r in closing.close_days(spark, records, at, path).collect())

    records = log(spark, ("a", 5, "u1"), ("b", 30, "u2"), ("c", 9_000, "clock ahead"))
    assert close(records, 3, 0) == []
    assert close(records, 3, 1) == [("2024-01-01", "a", "u1")]
    runs = VersionedTables(spark, path).runs
    late = log(spark, ("a", 2, "u0"), first=7)
    assert close(late, 4, 1) == [("2024-01-01", "a", "u0"), ("2024-01-02", "b", "u2")]
    assert VersionedTables(spark, path).runs["device_days", "2024-01-02"] == runs["device_days", "2024-01-02"]
    live = spark.createDataFrame([("a", "2024-01-01", 1), ("c", "2025-01-10", 3)], "mid STRING, dt STRING, ts BIGINT")
    live = live.selectExpr("mid", "'live' uid", "'' ar", "'' ch", "'' vc", "dt", "'00' hr", "ts")
    whole = closing.device_table(live, closing.closed_days(spark, path))
    assert sorted((r["mid"], r["uid"]) for r in whole.collect()) == [("a", "u0"), ("b", "u2"), ("c", "live")]


@pytest.mark.parametrize("at, day", [("2024-01-03T00:59:59", "2023-12-31"), ("2024-01-03T01:00:00", "2024-01-01")])
def test_last_closed_day(at, day):
    assert closing.last_closed_day(int(datetime.fromisoformat(at + "+00:00").timestamp() * 1000)) == day
