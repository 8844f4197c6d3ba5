"""Every report against its reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from daybook.plans import activity, documents, quality, search, topic


def test_documents_round_trip(spark, tables_dir, duck):
    import json

    from daybook.sources.tables import DAU_COLUMNS

    docs = documents.flat_json_documents(spark, tables_dir).toPandas()
    records = [tuple(json.loads(d).get(c) for c in DAU_COLUMNS) for d in docs["doc"]]
    want = duck.execute(activity.DAU_RECORDS_SQL).fetchall()
    assert sorted(records, key=str) == sorted([tuple(r) for r in want], key=str)
    assert all(json.loads(d)["mid"] == m for d, m in zip(docs["doc"], docs["doc_id"]))


def test_event_documents_keep_members(spark, tables_dir, duck):
    import json

    from daybook.plans.sql import with_parsed

    got = {(r["dt"], r["mid"]): json.loads(r["doc"]) for r in documents.event_json_documents(spark, tables_dir).collect()}
    want = duck.execute(with_parsed("""
        SELECT dt, mid, hr, value FROM entries
        QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts, partition, "offset") = 1""")).fetchall()
    assert len(got) == len(want)
    for dt, mid, hr, value in want:
        expected = json.loads(value)
        expected["dt"], expected["hr"] = dt, hr
        assert got[(dt, mid)] == expected
