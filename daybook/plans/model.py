"""Next-day return model: will an active device be active again tomorrow?

Features of an active (dt, mid) use only entries up to dt: recent activity
counts over 1, 3, 7 and 14 days, days since the device was first seen,
whether it was active the day before, its entries that day and the hour of
its first entry. A logistic regression (Spark ML, distributed training) is
fit on the training days and scores the later days.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.plans.common import entries, shared

FEATURES = ["active_1d_before", "active_3d", "active_7d", "active_14d", "days_known", "entries_today",
            "log_entries_7d", "first_hour"]


def device_day_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per active (dt, mid) with point-in-time features and the label."""
    per_day = (entries(spark, tables_dir).groupBy("dt", "mid")
               .agg(F.count(F.lit(1)).alias("entries_today"), F.min("hr").cast("int").alias("first_hour"))
               .withColumn("day", F.unix_date(F.to_date("dt"))))
    # Windows run over one device's active days (one row per day), ordered
    # by day number; range frames count calendar days, not rows.
    by_device = Window.partitionBy("mid").orderBy("day")

    def last_days(n: int) -> Window:
        return by_device.rangeBetween(-(n - 1), 0)

    feats = per_day.select(
        "dt", "mid", "day", "entries_today", "first_hour",
        (F.lag("day").over(by_device) == F.col("day") - 1).cast("double").alias("active_1d_before"),
        F.count(F.lit(1)).over(last_days(3)).cast("double").alias("active_3d"),
        F.count(F.lit(1)).over(last_days(7)).cast("double").alias("active_7d"),
        F.count(F.lit(1)).over(last_days(14)).cast("double").alias("active_14d"),
        (F.col("day") - F.min("day").over(by_device.rowsBetween(Window.unboundedPreceding, 0))).cast("double")
        .alias("days_known"),
        F.log1p(F.sum("entries_today").over(last_days(7))).alias("log_entries_7d"),
        (F.lead("day").over(by_device) == F.col("day") + 1).cast("double").alias("label"),
    )
    return feats.fillna(0.0, subset=["active_1d_before", "label"])


def next_day_return_model(spark: SparkSession, tables_dir: str, train_from: str = "2025-03-03",
                          train_to: str = "2025-03-23", score_from: str = "2025-03-24",
                          score_to: str = "2025-03-29") -> DataFrame:
    """p_return for every active (dt, mid) with dt in [score_from, score_to]."""
    feats = device_day_features(spark, tables_dir).withColumn("entries_today", F.col("entries_today").cast("double"))
    feats = feats.withColumn("first_hour", F.col("first_hour").cast("double"))
    # Scaling, training and scoring each pass over the rows: parse the logs once.
    feats = shared(feats.where(F.col("dt").between(train_from, score_to)))
    train = feats.where(F.col("dt").between(train_from, train_to))
    score = feats.where(F.col("dt").between(score_from, score_to))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ])
    model = pipeline.fit(train)
    scored = model.transform(score)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select("dt", "mid", p.alias("p_return"))
