"""Database change messages: last change per row, deletes, rejects, several runs."""

import json

import pytest

from daybook.plans import changes
from daybook.session import run_folder


def rows_of(table) -> list[tuple]:
    rows = [(r["database"], r["table"], r["id"], json.loads(r["data"])) for r in table.collect()]
    return sorted(rows, key=lambda r: r[:3])


@pytest.mark.parametrize("data", ["tables_dir", "odd_dir"])
def test_current_rows_match_reference_sql(spark, request, data):
    duck = request.getfixturevalue("duck" if data == "tables_dir" else "duck_odd")
    got = rows_of(changes.db_change_sync(spark, request.getfixturevalue(data)))
    want = [(*r[:3], json.loads(r[3])) for r in duck.execute(changes.DB_CHANGE_SYNC_SQL).fetchall()]
    assert got == sorted(want, key=lambda r: r[:3])


def test_any_split_into_runs_gives_one_result(spark):
    def change(kind, ts, **data):
        return json.dumps({"database": "shop", "table": "orders", "type": kind, "ts": ts, "data": data})

    # Made-up messages for this test, some of them deliberately broken.
    texts = [change("insert", 1, id=1, a="x"), change("delete", 5, id=1), change("update", 3, id=1, a="late"),
             change("delete", 1, id=2), change("insert", 2, id=2, b=[1, {"c": None}]), change("update", 9, id=3),
             change("Insert", 1, id=4), change("insert", "1", id=4), change("insert", 1, id=4.5), change("insert", 1),
             change("insert", 1, id=4) + " more", change("insert", 1, id=2 ** 63), "{", "", None, "[]", "[" * 20_000,
             *[change("insert", 1, id=4) + end for end in ("}", "]", ",", ",5", "],[1")],
             '{"database":"shop","table":"orders","type":"insert","ts":1,"data":{"id":7,"id":8}}']
    rows = spark.createDataFrame([(text, changes.CHANGE_TOPIC, 0, i) for i, text in enumerate(texts)],
                                 "value STRING, topic STRING, partition INT, offset BIGINT")
    rows = rows.selectExpr("*", "timestamp_seconds(offset) AS timestamp")
    rows = rows.unionByName(rows)
    want = [("shop", "orders", 2, {"id": 2, "b": [1, {"c": None}]}), ("shop", "orders", 3, {"id": 3}),
            ("shop", "orders", 8, {"id": 8})]
    root = run_folder(spark, "changes-test")
    whole = changes.sync_changes(rows, f"{root}/whole", f"{root}/whole-rejects")
    assert rows_of(changes.current_rows(whole)) == want
    assert spark.read.parquet(f"{root}/whole-rejects").count() == 16
    table = None
    for i in (2, 0, 1):
        table = changes.sync_changes(rows.where(f"offset % 3 = {i}"), f"{root}/{i}", f"{root}/{i}-rejects", table)
    assert rows_of(changes.current_rows(table)) == want
