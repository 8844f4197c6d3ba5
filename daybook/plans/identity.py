"""Device and user identity: which users use which devices, and clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.graph import frozen, min_label_components
from daybook.plans.common import parsed_log
from daybook.plans.sql import with_parsed
from daybook.session import checkpoint_root


def device_user_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each (device, user) seen together in valid records, with first and
    last event time and the number of records."""
    rows = parsed_log(spark, tables_dir).where(F.col("ok") & F.col("mid").isNotNull() & F.col("uid").isNotNull())
    return rows.groupBy("mid", "uid").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                                          F.count(F.lit(1)).alias("records"))


DEVICE_USER_LINKS_SQL = with_parsed("""
SELECT mid, uid, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS records FROM events
WHERE mid IS NOT NULL AND uid IS NOT NULL GROUP BY mid, uid
""")


def device_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices linked directly or through shared users form one identity.

    cluster_mid is the smallest device id of the cluster; devices without
    links are clusters of their own.
    """
    checkpoint_root(spark)
    valid = parsed_log(spark, tables_dir, distinct=False).where(F.col("ok") & F.col("mid").isNotNull())
    # One pass over the log: distinct (device, user-or-null) pairs, reused below.
    pairs = frozen(valid.select("mid", "uid").distinct())
    links = pairs.where(F.col("uid").isNotNull())
    labels = min_label_components(links, pairs.select("mid"))
    labels = labels.select(F.col("node").alias("mid"), F.col("label").alias("cluster_mid"))
    devices = labels.groupBy("cluster_mid").agg(F.count(F.lit(1)).alias("cluster_devices"))
    users = (links.join(labels, on="mid").groupBy("cluster_mid")
             .agg(F.count_distinct("uid").alias("cluster_users")))
    return (labels.join(devices, on="cluster_mid").join(users, on="cluster_mid", how="left")
            .select("mid", "cluster_mid", "cluster_devices",
                    F.coalesce(F.col("cluster_users"), F.lit(0)).cast("bigint").alias("cluster_users")))
