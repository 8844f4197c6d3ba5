"""Field profile of messages: paths, types, counts and copies."""

from daybook.plans.fields import field_profile


def test_paths_types_and_copies(spark):
    # Made-up messages for this test, some of them not JSON objects.
    texts = ['{"a":1,"b":[{"c":null},{"c":"x"},[true]],"a":{"d.e":2.5}}', '{"a":7,"b":[]}', "[1]", '{"a":NaN}', '{"a":1} x', "", None, "[" * 20_000,
             '{"a":' * 20_000 + "1" + "}" * 20_000]
    rows = spark.createDataFrame([(text, 0, i) for i, text in enumerate(texts)], "value STRING, partition INT, offset BIGINT")
    rows = rows.selectExpr("*", "timestamp_seconds(offset) AS timestamp")
    got = field_profile(rows.unionByName(rows)).selectExpr("path", "type", "records", "unix_seconds(first_seen)", "unix_seconds(last_seen)")
    assert sorted(map(tuple, got.collect())) == [
        ("a", "number", 1, 1, 1), ("a", "object", 1, 0, 0), ("a.d.e", "number", 1, 0, 0), ("b", "array", 2, 0, 1),
        ("b[]", "array", 1, 0, 0), ("b[]", "object", 1, 0, 0), ("b[].c", "null", 1, 0, 0), ("b[].c", "string", 1, 0, 0),
        ("b[][]", "boolean", 1, 0, 0)]
