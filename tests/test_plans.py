"""Physical plan checks: pushdown, pruning, no Python in the hot path."""

from __future__ import annotations

from daybook.plans import activity, clients, topic


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_and_columns_reach_the_scan(spark, tables_dir):
    plan = _plan(activity.dau_by_day(spark, tables_dir))
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "EqualTo(topic,ODS_BASE_LOG)" in pushed
    assert "ReadSchema: struct<value:string,topic:string>" in plan


def test_message_text_is_not_shuffled(spark, tables_dir):
    plan = _plan(topic.resume_from_positions(spark, tables_dir))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning(_file" not in plan


def test_messages_are_read_once(spark, tables_dir):
    assert "log_records" not in _plan(topic.producer_duplicates(spark, tables_dir))


def test_attribute_changes_do_not_depend_on_the_block_length(spark, small_dir):
    whole, cut = (clients.device_attribute_changes(spark, small_dir, block_ms=ms) for ms in (10 ** 12, 1_000))
    assert sorted(map(str, whole.collect())) == sorted(map(str, cut.collect()))


def test_first_entry_is_partially_aggregated(spark, tables_dir):
    plan = _plan(activity.dau_records(spark, tables_dir))
    assert "partial_min" in plan


def test_top_devices_limit_before_shuffle(spark, tables_dir):
    plan = _plan(activity.top_devices_by_entries(spark, tables_dir))
    assert "WindowGroupLimit" in plan


def test_first_entry_takes_one_shuffle(spark):
    from pyspark.sql import functions as F

    from daybook.operators.firsts import first_per_key

    rows = spark.range(0, 10_000, 1, 16).select(
        (F.col("id") % 7).cast("string").alias("dt"), (F.col("id") % 101).cast("string").alias("mid"),
        F.col("id").alias("ts"), (F.col("id") % 4).cast("int").alias("partition"), F.col("id").alias("offset"),
        F.lit("u").alias("uid"))
    df = first_per_key(rows, ["dt", "mid"], ["ts", "partition", "offset"], ["uid"])
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_min" in plan
