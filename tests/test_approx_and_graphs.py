"""Results without an exact SQL statement, checked by brute force."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from daybook.operators.graph import min_label_components
from daybook.plans import activity, approx, identity, model, quality, topic
from tests.compare import assert_same


def test_approx_day_counts_within_bound(spark, tables_dir):
    a = {r["dt"]: r["approx_devices"] for r in approx.approx_dau_by_day(spark, tables_dir).collect()}
    e = {r["dt"]: r["devices"] for r in activity.dau_by_day(spark, tables_dir).collect()}
    assert set(a) == set(e)
    assert all(abs(a[d] - e[d]) <= max(0.05 * e[d], 1) for d in e)


def test_approx_group_counts_within_bound(spark, odd_dir, duck_odd):
    from daybook.plans.sql import with_parsed

    got = {(r["dt"], r["ar"], r["ch"]): r["approx_devices"]
           for r in approx.approx_dau_by_area_channel(spark, odd_dir).collect()}
    want = duck_odd.execute(with_parsed("SELECT dt, ar, ch, count(DISTINCT mid) FROM entries GROUP BY ALL")).fetchall()
    assert len(got) == len(want)
    for dt, ar, ch, n in want:
        assert abs(got[(dt, ar, ch)] - n) <= max(0.05 * n, 2)


def test_lag_quantiles_within_rank_bound(spark, tables_dir):
    from daybook.plans.quality import _valid_with_lag

    lags = _valid_with_lag(spark, tables_dir).groupBy("ingest_dt").agg(F.sort_array(F.collect_list("lag_ms")).alias("v"))
    values = {r["ingest_dt"]: r["v"] for r in lags.collect()}
    for r in quality.ingest_lag_quantiles(spark, tables_dir).collect():
        v = values[r["ingest_dt"]]
        n = len(v)
        assert r["records"] == n
        for q, got in ((0.5, r["p50_ms"]), (0.99, r["p99_ms"])):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert v[lo - 1] <= got <= v[hi - 1]


def test_components_match_union_find(spark):
    # A small made-up graph: d1-u1-d2-u2-d3 chain, d4 alone, d5-u3.
    links = spark.createDataFrame([("d3", "u2"), ("d2", "u2"), ("d2", "u1"), ("d1", "u1"), ("d5", "u3")],
                                  "mid STRING, uid STRING")
    nodes = spark.createDataFrame([(m,) for m in ["d1", "d2", "d3", "d4", "d5"]], "mid STRING")
    got = {r["node"]: r["label"] for r in min_label_components(links, nodes).collect()}
    assert got == {"d1": "d1", "d2": "d1", "d3": "d1", "d4": "d4", "d5": "d5"}


def test_chain_of_many_devices_resolves(spark):
    # A made-up chain: neighbouring devices share one user each.
    links = spark.range(150).selectExpr("explode(array(id, id + 1)) AS mid", "id AS uid")
    got = min_label_components(links, links.select("mid")).collect()
    assert len(got) == 151 and {r["label"] for r in got} == {0}


def test_identity_clusters_on_data(spark, odd_dir):
    got = identity.device_identity_clusters(spark, odd_dir).toPandas()
    links = identity.device_user_links(spark, odd_dir).toPandas()
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for m in got.mid:
        find(("d", m))
    for m, u in zip(links.mid, links.uid):
        a, b = find(("d", m)), find(("u", u))
        if a != b:
            parent[a] = b
    members: dict = {}
    for m in got.mid:
        members.setdefault(find(("d", m)), [set(), set()])[0].add(m)
    for m, u in zip(links.mid, links.uid):
        members[find(("u", u))][1].add(u)
    assert got.mid.is_unique
    for r in got.itertuples():
        devs, users = members[find(("d", r.mid))]
        assert (r.cluster_mid, r.cluster_devices, r.cluster_users) == (min(devs), len(devs), len(users))


def test_offset_gaps_across_small_blocks(spark, tables_dir, duck):
    assert_same(topic.offset_gaps(spark, tables_dir, block=7), duck, topic.OFFSET_GAPS_SQL)


def test_return_model_ranks_returning_devices(spark, tables_dir):
    scored = model.next_day_return_model(spark, tables_dir).toPandas()
    labels = model.device_day_features(spark, tables_dir).select("dt", "mid", "label").toPandas()
    m = scored.merge(labels, on=["dt", "mid"])
    assert len(m) == len(scored) and scored.p_return.between(0, 1).all()
    assert m.dt.min() >= "2025-03-24" and m.dt.max() <= "2025-03-29"
    ranks = m.p_return.rank()
    pos = (m.label == 1).sum()
    neg = len(m) - pos
    auc = (ranks[m.label == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)
    assert auc >= 0.65
