"""Tokens, matching and highlighting on made-up titles."""

from __future__ import annotations

from pyspark.sql import functions as F

from daybook.functions.text import has_any_token, highlight, query_tokens, tokens
from daybook.operators.search import page, sort_keys
from daybook.plans import search

TITLES = [  # made up for the test
    ("1", "Red Sea reduced seared red", 7.0), ("2", "Operation Red-Sea", 8.0), ("3", "Redwood", 9.0),
    ("4", "Ｒｅｄ", 9.5), ("5", "Opération", 6.0), ("6", None, 5.0), ("7", "", 5.0), ("8", "the Sea's edge.", None),
    ("9", "RED", 8.0), ("10", "  red  ", 8.0),
]


def test_tokens_and_match(spark):
    df = spark.createDataFrame(TITLES, "id STRING, name STRING, doubanScore DOUBLE")
    got = {r["id"]: r["m"] for r in df.select("id", has_any_token(F.col("name"), "operation red sea").alias("m")).collect()}
    assert {k for k, v in got.items() if v} == {"1", "2", "8", "9", "10"}
    toks = {r["id"]: r["t"] for r in df.select("id", tokens(F.col("name")).alias("t")).collect()}
    assert toks["2"] == ["operation", "red", "sea"] and toks["8"] == ["the", "sea", "s", "edge"] and toks["6"] is None
    assert query_tokens("Operation  RED sea red") == ["operation", "red", "sea"]


def test_highlight_keeps_case_and_text(spark):
    df = spark.createDataFrame([("Red Sea reduced seared red",), ("x-RED.",)], "name STRING")
    got = [r["h"] for r in df.select(highlight(F.col("name"), "operation red sea").alias("h")).collect()]
    tag = "<span color='red'>"
    assert got[0] == f"{tag}Red</span> {tag}Sea</span> reduced seared {tag}red</span>"
    assert got[1] == f"x-{tag}RED</span>."


def test_pages_concatenate_to_the_order(spark, tables_dir):
    hits = search.search_match(spark, tables_dir)
    order = sort_keys("doubanScore", "id", descending=False)
    whole = [r["id"] for r in hits.orderBy(*order).collect()]
    pages = []
    for start in range(0, len(whole) + 10, 10):
        pages += [r["id"] for r in page(hits, order, start, 10, "position").orderBy("position").collect()]
    assert pages == whole


def test_search_plans_as_top_k(spark, tables_dir):
    plan = search.search_top(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
