"""Edge rows for parsing, entries and the DAU record.

All rows here are made up for the test: hand-written log messages covering
each branch of the parsing and entry rules.
"""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from daybook.operators.events import parse_records, session_entries, valid_events
from daybook.plans.common import dau_from_entries
from daybook.sources.tables import LOG_RECORD_SCHEMA

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)

# (value, expected outcome) for one partition; offset = position in the list.
EDGE_ROWS = [
    ('{"common":{"mid":"a","uid":"1"},"page":{"page_id":"home"},"ts":1704070800000}', "kept"),
    ('{"common":{"mid":"a","uid":"2"},"page":{},"ts":1704074400000}', "duplicate"),
    ('{"common":{"mid":"b"},"page":{},"ts":1704074400000}', "kept"),
    ('{"common":{"mid":"c"},"page":{"last_page_id":""},"ts":1704074400000}', "kept"),
    ('{"common":{"mid":"d"},"page":{"last_page_id":null},"ts":1704074400000}', "kept"),
    ('{"common":{"mid":"e"},"page":{"last_page_id":" "},"ts":1704074400000}', "filtered"),
    ('{"common":{"mid":"b"},"page":{"last_page_id":"home"},"ts":1704070800000}', "filtered"),
    ('{"common":{"mid":"g"},"ts":1704074400000}', "filtered"),
    ('{"common":{"mid":"g"},"page":null,"ts":1704074400000}', "filtered"),
    ('{"common":{"mid":"h"},"page":{},"ts":1704153599999}', "kept"),
    ('{"common":{"mid":"h"},"page":{},"ts":1704153600000}', "kept"),
    ('{"common":{"mid":"i","uid":7},"page":{},"ts":"1704074400000"}', "kept"),
    ('{"common":{"mid":"j","uid":"1"},"page":{},"ts":1704074400000}', "kept"),
    ('{"common":{"mid":""},"page":{},"ts":1704074400000}', "kept"),
    ('{"common":{"mid":"k"},"page":{}}', "no_ts"),
    ('{"page":{},"ts":1704074400000}', "no_mid"),
    ('{"ts":1704074400000}', "filtered"),
    ("{oops", "not_json"),
    ('{"common":{"mid":"l"},"page":"x","ts":1704074400000}', "bad_page"),
    ('{"common":{"mid":"m"},"page":{},"ts":9223372036854775807}', "bad_ts"),
    ("", "not_json"),
    (None, "not_json"),
    ("[1, 2]", "not_json"),
    ("{'ts': 1}", "not_json"),
    ('{"common":{"mid":"n"},"page":{},"ts":1.5}', "bad_ts"),
    ('{"common":{"mid":"n"},"page":{},"ts":null}', "no_ts"),
    ('{"common":{"mid":"n"},"page":{},"ts":-1}', "bad_ts"),
    ('{"common":{"mid":"o"},"page":[1],"ts":1704074400000}', "bad_page"),
    ('{"common":"x","page":{},"ts":1704074400000}', "no_mid"),
    ('{"common":{"mid":true},"page":{"last_page_id":"a"},"ts":1704074400000}', "filtered"),
    ('{"common":{"mid":"p","ch":true,"vc":{"a":1},"ar":1.5},"page":{},"ts":"0017"}', "kept"),
    *[('{"common":{"mid":"q"},"page":{},"ts":5}' + end, "not_json") for end in ("}", "]", ",", ",5", ',"x"', ',{"a":1}', "{}", "],[1")],
    ('{"common":{"mid":"g"},"ts":5} \n', "filtered"),
    ('{"common":{"mid":"g"},"page":{"last_page_id":{"a":1,"a":2}},"ts":5}', "filtered"),
    ('{"common":{"mid":"g"},"ts":{"a":1,"a":2}}', "bad_ts"),
    ('{"common":{"mid":"g"},"p\\u0061ge":"x","ts":5}', "bad_page"),
    ("[" * 20_000, "not_json"),
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = [(v, "ODS_BASE_LOG", 0, i, T0) for i, (v, _) in enumerate(EDGE_ROWS)]
    rows.append(('{"ts":1}', "ODS_BASE_DB", 0, 0, T0))
    return spark.createDataFrame(rows, LOG_RECORD_SCHEMA)


def test_reasons_and_validity(edge):
    parsed = {r["offset"]: r for r in parse_records(edge).collect()}
    assert len(parsed) == len(EDGE_ROWS)
    for i, (_, outcome) in enumerate(EDGE_ROWS):
        row = parsed[i]
        if outcome in ("not_json", "no_ts", "bad_ts", "bad_page", "no_mid"):
            assert row["reason"] == outcome and not row["ok"], (i, row)
        else:
            assert row["ok"] and row["reason"] is None, (i, row)


def test_field_coercion(edge):
    parsed = {r["offset"]: r for r in parse_records(edge).collect()}
    assert parsed[11]["uid"] == "7" and parsed[11]["ts"] == 1704074400000
    assert parsed[13]["mid"] == ""
    assert parsed[17]["mid"] is None and parsed[17]["has_page"] is False and parsed[17]["is_entry"] is False
    assert parsed[29]["mid"] is None
    p = parsed[30]
    assert (p["ch"], p["vc"], p["ar"], p["ts"]) == (None, None, "1.5", 17)
    assert parsed[5]["last_page_id"] == " " and parsed[5]["is_entry"] is False
    assert parsed[19]["ts"] == 9223372036854775807


def test_dau_records_from_edge_rows(edge):
    entries = session_entries(valid_events(parse_records(edge)))
    got = {(r["dt"], r["mid"]): r for r in dau_from_entries(entries).collect()}
    assert sorted(got) == sorted([
        ("2024-01-01", "a"), ("2024-01-01", "b"), ("2024-01-01", "c"), ("2024-01-01", "d"),
        ("2024-01-01", "h"), ("2024-01-01", "i"), ("2024-01-01", "j"), ("2024-01-01", ""),
        ("2024-01-02", "h"), ("1970-01-01", "p")])
    assert got[("2024-01-01", "a")]["uid"] == "1" and got[("2024-01-01", "a")]["hr"] == "01"
    assert got[("2024-01-01", "b")]["ts"] == 1704074400000
    assert got[("2024-01-01", "h")]["hr"] == "23" and got[("2024-01-02", "h")]["hr"] == "00"


def test_zone_boundary(spark):
    rows = [('{"common":{"mid":"z"},"page":{},"ts":%d}' % ts, "ODS_BASE_LOG", 0, i, T0)
            for i, ts in enumerate([1611244799999, 1611244800000])]
    events = valid_events(parse_records(spark.createDataFrame(rows, LOG_RECORD_SCHEMA)), "Asia/Shanghai")
    got = sorted((r["dt"], r["hr"]) for r in events.collect())
    assert got == [("2021-01-21", "23"), ("2021-01-22", "00")]


def test_session_zone_does_not_matter(spark, edge):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = sorted((r["dt"], r["hr"]) for r in valid_events(parse_records(edge)).where("mid = 'h'").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [("2024-01-01", "23"), ("2024-01-02", "00")]
