"""DAU records and first entries as JSON documents for a keyed store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.documents import event_document, flat_document
from daybook.operators.events import session_entries, valid_events
from daybook.operators.firsts import first_per_key
from daybook.plans.common import WINNER_ORDER, dau, parsed_log
from daybook.sources.tables import DAU_COLUMNS


def flat_json_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each DAU record as (dt, doc_id = mid, flat JSON document)."""
    return dau(spark, tables_dir).select("dt", F.col("mid").alias("doc_id"), flat_document(DAU_COLUMNS).alias("doc"))


def event_json_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each (dt, mid)'s first session-entry event as its whole JSON object,
    with members dt and hr set.

    The raw text rides along in the first-entry aggregate, so it is reduced
    per task before the shuffle instead of joining the winners back to the
    raw records (which would shuffle every raw record).
    """
    parsed = parsed_log(spark, tables_dir, keep_value=True, distinct=False)
    entries = session_entries(valid_events(parsed))
    firsts = first_per_key(entries, ["dt", "mid"], WINNER_ORDER, ["hr", "value"])
    doc = event_document(F.col("value"), {"dt": F.col("dt"), "hr": F.col("hr")})
    return firsts.select("dt", "mid", doc.alias("doc"))
