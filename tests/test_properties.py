"""Property: first entries merge across any split into batches."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from daybook.operators.firsts import first_per_key

ROW = st.tuples(st.sampled_from(["d1", "d2"]), st.sampled_from(["a", "b", "c", ""]),
                st.integers(0, 5), st.integers(0, 2), st.sampled_from(["u1", "u2", None]))
SCHEMA = "dt STRING, mid STRING, ts BIGINT, partition INT, uid STRING, offset BIGINT"


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=25), cuts=st.lists(st.integers(0, 25), max_size=3))
def test_merging_batch_winners_equals_the_whole(spark, rows, cuts):
    # Each row gets its own offset so (ts, partition, offset) orders rows totally.
    data = [(dt, mid, ts, p, uid, i) for i, (dt, mid, ts, p, uid) in enumerate(rows)]
    whole = first_per_key(spark.createDataFrame(data, SCHEMA), ["dt", "mid"], ["ts", "partition", "offset"], ["uid"])
    bounds = sorted({0, len(data), *[c for c in cuts if c < len(data)]})
    merged = None
    for lo, hi in zip(bounds, bounds[1:]):
        part = spark.createDataFrame(data[lo:hi], SCHEMA)
        firsts = first_per_key(part, ["dt", "mid"], ["ts", "partition", "offset"], ["uid"])
        merged = firsts if merged is None else merged.unionByName(firsts)
    merged = first_per_key(merged, ["dt", "mid"], ["ts", "partition", "offset"], ["uid"])
    assert sorted(map(tuple, whole.collect()), key=str) == sorted(map(tuple, merged.collect()), key=str)
