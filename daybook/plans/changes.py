"""Current rows of the shop's database tables, from the change messages
landed beside the app logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.documents import last_members, only_value
from daybook.operators.graph import landed
from daybook.session import run_folder
from daybook.sources.tables import read_log_records

CHANGE_TOPIC = "ODS_BASE_DB"
ROW_KEY = ["database", "table", "id"]
# Decides which change of a row is the last one; a topic position is unique.
CHANGE_ORDER = ["ts", "timestamp", "partition", "offset"]
CHANGE_COLUMNS = [*ROW_KEY, *CHANGE_ORDER, "type", "data"]


def _typed(document: Column, path: str, json_type: str, sql_type: str) -> Column:
    """The member at ``path`` if it has exactly this JSON type, else null."""
    member = F.try_variant_get(document, path, "variant")
    return F.when(F.schema_of_variant(member) == json_type, member.cast(sql_type))


def parse_changes(records: DataFrame) -> DataFrame:
    """CHANGE_COLUMNS of each message of the change topic, and ``rejected``:
    the text of a message that is no valid change, else null.

    A change names its database and table, is an insert, update or delete,
    and has an integer time and a data object with an integer id. Landed
    copies are still present.
    """
    rows = records.where(F.col("topic") == CHANGE_TOPIC).select("partition", "offset", "timestamp", "value")
    rows = rows.withColumn("text", last_members(F.col("value"))).withColumn("change", only_value(F.col("text")))
    change, data = F.col("change"), F.try_variant_get("change", "$.data", "variant")
    rows = rows.select(
        _typed(change, "$.database", "STRING", "string").alias("database"),
        _typed(change, "$.table", "STRING", "string").alias("table"),
        _typed(change, "$.data.id", "BIGINT", "bigint").alias("id"),
        _typed(change, "$.ts", "BIGINT", "bigint").alias("ts"), "timestamp", "partition", "offset",
        _typed(change, "$.type", "STRING", "string").alias("type"),
        F.when(F.schema_of_variant(data).startswith("OBJECT"), F.to_json(data)).alias("data"), "value")
    valid = F.col("type").isin("insert", "update", "delete")
    for name in [*ROW_KEY, "ts", "data"]:
        valid = valid & F.col(name).isNotNull()
    return rows.select(*CHANGE_COLUMNS, F.when(~F.coalesce(valid, F.lit(False)), F.coalesce("value", F.lit(""))).alias("rejected"))


def last_changes(changes: DataFrame) -> DataFrame:
    """The last change of each row, deletes included."""
    last = F.max(F.struct(*CHANGE_ORDER, "type", "data")).alias("last")
    return changes.groupBy(*ROW_KEY).agg(last).select(*ROW_KEY, "last.*").select(*CHANGE_COLUMNS)


def sync_changes(records: DataFrame, table_path: str, quarantine_path: str, stored: DataFrame | None = None) -> DataFrame:
    """Apply the changes in ``records`` to ``stored`` and write the result to
    the new folder ``table_path``; messages that are no change go to the new
    folder ``quarantine_path``.

    ``stored`` is the table that an earlier run wrote, and stays readable. The
    table keeps deletes with their time, so late messages cannot bring a
    deleted row back, and any split of the messages into runs gives one result.
    """
    parsed = landed(parse_changes(records), "parsed-changes")
    rejects = parsed.where("rejected IS NOT NULL").dropDuplicates(["partition", "offset"])
    rejects.select("partition", "offset", "timestamp", F.col("rejected").alias("value")).write.parquet(quarantine_path)
    changes = parsed.where("rejected IS NULL").select(*CHANGE_COLUMNS)
    merged = last_changes(changes if stored is None else changes.unionByName(stored))
    merged.write.parquet(table_path)
    return records.sparkSession.read.schema(merged.schema).parquet(table_path)


def current_rows(table: DataFrame) -> DataFrame:
    return table.where("type != 'delete'").select(*ROW_KEY, "data")


def db_change_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(database, table, id, data): rows whose last change is not a delete,
    with the data object of that change."""
    root = run_folder(spark, "db_change_sync")
    return current_rows(sync_changes(read_log_records(spark, tables_dir), f"{root}/table", f"{root}/quarantine"))


# ``data`` is equal as parsed JSON; the order of its members may differ.
DB_CHANGE_SYNC_SQL = """
WITH changes AS (
  SELECT json_extract_string(value, '$.database') AS "database", json_extract_string(value, '$.table') AS "table",
         json_extract(value, '$.data.id')::BIGINT AS id, json_extract_string(value, '$.type') AS type,
         json_extract(value, '$.ts')::BIGINT AS ts, "timestamp", partition, "offset",
         json_extract(value, '$.data')::VARCHAR AS data
  FROM (SELECT * FROM log_records WHERE topic = 'ODS_BASE_DB' AND try(json_valid(value)))
  WHERE json_type(value, '$.database') = 'VARCHAR' AND json_type(value, '$.table') = 'VARCHAR'
    AND json_type(value, '$.type') = 'VARCHAR' AND json_extract_string(value, '$.type') IN ('insert', 'update', 'delete')
    AND json_type(value, '$.ts') IN ('UBIGINT', 'BIGINT') AND json_type(value, '$.data.id') IN ('UBIGINT', 'BIGINT')
)
SELECT "database", "table", id, data FROM (
  SELECT * FROM changes
  QUALIFY row_number() OVER (PARTITION BY "database", "table", id ORDER BY ts DESC, "timestamp" DESC, partition DESC, "offset" DESC) = 1)
WHERE type != 'delete'
"""
