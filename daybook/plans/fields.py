"""Which fields the app-log messages really carry."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.graph import landed
from daybook.sources.tables import LOG_TOPIC, read_log_records

JSON_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def _no_json(constant: str):
    raise ValueError(f"{constant} is not JSON")


def message_shape(text: str | None) -> str | None:
    """The sorted distinct [path, type] pairs of a JSON object, as JSON text;
    null for any other text or one nested too deeply to be read. Elements of an array share the path ``name[]``."""
    try:
        # Only the types count, so numbers need not be converted.
        message = json.loads(text or "", parse_int=lambda _: 0.0, parse_float=lambda _: 0.0, parse_constant=_no_json)
    except (ValueError, RecursionError):
        return None
    if not isinstance(message, dict):
        return None
    found, open_values = set(), list(message.items())
    while open_values:
        path, value = open_values.pop()
        found.add((path, JSON_TYPES[type(value)]))
        if isinstance(value, dict):
            open_values += [(f"{path}.{name}", member) for name, member in value.items()]
        elif isinstance(value, list):
            open_values += [(f"{path}[]", element) for element in value]
    return json.dumps(sorted(found))


def field_profile(records: DataFrame) -> DataFrame:
    """(path, type, records, first_seen, last_seen) of every field in ``value``.

    Messages of one client version look alike, so there are few distinct
    shapes: records are counted by the hash of their shape, and only the
    shapes are taken apart into fields.
    """
    @F.arrow_udf("string")
    def shape(texts: pa.Array) -> pa.Array:
        return pa.array([message_shape(text.as_py()) for text in texts], pa.string())

    rows = records.select("partition", "offset", "timestamp", shape("value").alias("shape")).where("shape IS NOT NULL")
    rows = landed(rows.withColumn("hash", F.xxhash64("shape")), "message-shapes")
    counts = (rows.select("partition", "offset", "timestamp", "hash").dropDuplicates(["partition", "offset"]).groupBy("hash")
              .agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last")))
    shapes = rows.select("hash", "shape").dropDuplicates(["hash"])
    fields = counts.join(shapes, "hash").withColumn("field", F.explode(F.from_json("shape", "array<array<string>>")))
    return (fields.groupBy(F.col("field")[0].alias("path"), F.col("field")[1].alias("type"))
            .agg(F.sum("n").alias("records"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen")))


def log_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of the app logs with its JSON types, frequency and time span."""
    return field_profile(read_log_records(spark, tables_dir).where(F.col("topic") == LOG_TOPIC))
