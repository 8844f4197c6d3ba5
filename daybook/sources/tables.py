"""Readers for the tables a deployment lands, each with a declared schema.

Declaring the schema avoids a schema-inference pass over the files and keeps
types stable (``dt`` stays a string, never an inferred date). All readers are
plain Parquet scans, so Catalyst prunes columns and pushes filters into them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_TOPIC = "ODS_BASE_LOG"

# Raw topic records: message text plus the topic position and broker ingest time.
LOG_RECORD_SCHEMA = "value STRING, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"

# Committed consumer positions, one row per commit.
POSITIONS_SCHEMA = (
    "topic STRING, group_id STRING, partition INT, until_offset BIGINT, batch_id BIGINT, committed_at TIMESTAMP"
)

# The daily active device record.
DAU_SCHEMA = "mid STRING, uid STRING, ar STRING, ch STRING, vc STRING, dt STRING, hr STRING, ts BIGINT"

MOVIES_SCHEMA = "id STRING, name STRING, doubanScore DOUBLE"

AREAS_SCHEMA = "ar STRING, area_name STRING, region STRING"

DAU_COLUMNS = ["mid", "uid", "ar", "ch", "vc", "dt", "hr", "ts"]


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_records", LOG_RECORD_SCHEMA)


def read_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "positions", POSITIONS_SCHEMA)


def read_dau_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dau_daily", DAU_SCHEMA)


def read_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movies", MOVIES_SCHEMA)


def read_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "areas", AREAS_SCHEMA)
