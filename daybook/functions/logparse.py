"""Parse app-log JSON text into typed fields, with a validity flag and reason.

One ``from_json`` pass reads only the members the jobs use (``common``,
``page.last_page_id``, ``ts``); everything else in the message, such as long
error texts or display arrays, is skipped by the streaming JSON reader. The
scalar members are read as VARIANT, so their JSON type (string, number,
null, other) is known exactly. The parser stops at the end of the first value,
so the message is read as the first element of an array whose second element
holds the message's hash: they are all there is only if nothing follows the
object. A member that comes out null though its name occurs in the text is
rare; only such messages are read again. No Python runs per row.

Rules:

* ``mid``, ``uid``, ``ar``, ``ch``, ``vc``: members of the top-level object
  ``common``; a JSON string as is, a JSON number as its decimal text,
  anything else null. Case and spaces are kept.
* ``has_page``: ``page`` is a JSON object.
* ``is_entry``: ``page`` is an object whose ``last_page_id`` is absent, null
  or exactly ``''`` (``' '`` is not an entry).
* ``ts``: a JSON integer, or a string of decimal digits with an optional
  leading minus, that fits a long; otherwise null.
* ``ok``: the text is a JSON object, ``ts`` lies in
  [0, 253402300800000) (before year 10000), ``page`` is absent, null or an
  object, and an entry carries a device id.
* ``reason``: for rows that are not ok, the first of ``not_json``, ``no_ts``,
  ``bad_ts``, ``bad_page``, ``no_mid``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The members the jobs use; scalars stay VARIANT to keep their JSON type.
LOG_JSON_SCHEMA = ("ARRAY<STRUCT<common STRUCT<mid VARIANT, uid VARIANT, ar VARIANT, ch VARIANT, vc VARIANT>, "
                   "page STRUCT<last_page_id VARIANT>, ts VARIANT, message_hash BIGINT>>")

# Strict JSON: neither single-quoted keys and strings nor NaN are JSON.
LOG_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Event times must fall before 10000-01-01T00:00:00Z.
MAX_TS_EXCLUSIVE = 253402300800000

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
_INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT)$"

COMMON_FIELDS = ["mid", "uid", "ar", "ch", "vc"]

REJECT_REASONS = ["not_json", "no_ts", "bad_ts", "bad_page", "no_mid"]


def _json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def json_text(v: Column) -> Column:
    """A JSON string as is, a JSON number as its decimal text, anything else null."""
    kind = F.schema_of_variant(v)
    return F.when((kind == "STRING") | kind.rlike(_NUMBER_TYPES), v.cast("string"))


def parse_log(df: DataFrame, value_col: str = "value", into: str = "_p") -> DataFrame:
    """``df`` with a struct column ``into`` of parsed fields of ``value_col``.

    Fields: mid, uid, ar, ch, vc, has_page, last_page_id, is_entry, ts, ok,
    reason.

    The derivation is staged in separate projections so that every
    intermediate value is computed once per row.
    """
    value = F.col(value_col)
    mark = F.xxhash64(value)
    text = F.concat(F.lit("["), value, F.lit(',{"message_hash":'), mark.cast("string"), F.lit("}]"))
    stage = df.withColumn("_j", F.from_json(text, LOG_JSON_SCHEMA, LOG_JSON_OPTIONS))
    message, page = F.col("_j")[0], F.col("_j")[0]["page"]

    # 1. The members. One that is null is absent, or of another type than expected.
    def named(name: str) -> Column:
        return value.contains(name) | value.contains("\\u")

    unsure = message["ts"].isNull() | (page.isNull() & named('"page"')) | (
        page.isNotNull() & page["last_page_id"].isNull() & named('"last_page_id"'))
    again = {"_texts": "page STRING, ts STRING", "_page": "page STRUCT<last_page_id STRING>"}
    stage = stage.select("*", *[F.when(unsure, F.from_json(value, schema, LOG_JSON_OPTIONS)).alias(name)
                                for name, schema in again.items()])
    members = {f"_m_{name}": message["common"][name] for name in COMMON_FIELDS}
    members["_m_last"] = page["last_page_id"]
    members["_m_ts"] = message["ts"]
    alone = (F.size("_j") == 2) & (F.col("_j")[1]["message_hash"] == mark) & message.isNotNull()
    members["_not_json"] = ~F.coalesce(alone, F.lit(False))
    members["_has_page"] = page.isNotNull() | F.col("_page.page").isNotNull()
    members["_page_present"] = page.isNotNull() | F.col("_texts.page").isNotNull()
    members["_last_other"] = page["last_page_id"].isNull() & F.col("_page.page.last_page_id").isNotNull()
    members["_ts_other"] = message["ts"].isNull() & F.col("_texts.ts").isNotNull()
    stage = stage.select("*", *[c.alias(n) for n, c in members.items()]).drop("_j", *again)

    # 2. Typed values.
    last_v, ts_v = F.col("_m_last"), F.col("_m_ts")
    has_page = F.col("_has_page")
    ts_kind = F.schema_of_variant(ts_v)
    ts_text = F.when((ts_kind == "STRING") | ts_kind.rlike(_INTEGER_TYPES), ts_v.cast("string"))
    empty_last = (F.schema_of_variant(last_v) == "STRING") & (last_v.cast("string") == F.lit(""))
    typed = {name: json_text(F.col(f"_m_{name}")) for name in COMMON_FIELDS}
    typed["_last_page_id"] = F.when(has_page, json_text(last_v))
    typed["_is_entry"] = has_page & ~F.col("_last_other") & (last_v.isNull() | _json_null(last_v) | F.coalesce(empty_last, F.lit(False)))
    typed["_ts"] = F.when(ts_text.rlike(r"^-?[0-9]+$"), ts_text.try_cast("bigint"))
    typed["_no_ts"] = (ts_v.isNull() & ~F.col("_ts_other")) | _json_null(ts_v)
    stage = stage.select("*", *[c.alias(n) for n, c in typed.items()])

    # 3. Reason and the output struct.
    ts = F.col("_ts")
    keep = ~F.col("_not_json")
    reason = (
        F.when(F.col("_not_json"), "not_json")
        .when(F.col("_no_ts"), "no_ts")
        .when(ts.isNull() | (ts < 0) | (ts >= F.lit(MAX_TS_EXCLUSIVE)), "bad_ts")
        .when(F.col("_page_present") & ~has_page, "bad_page")
        .when(F.col("_is_entry") & F.col("mid").isNull(), "no_mid")
    )
    stage = stage.withColumn("_reason", reason)
    out = F.struct(
        *[F.when(keep, F.col(name)).alias(name) for name in COMMON_FIELDS],
        (keep & has_page).alias("has_page"),
        F.when(keep, F.col("_last_page_id")).alias("last_page_id"),
        (keep & F.col("_is_entry")).alias("is_entry"),
        F.when(keep, ts).alias("ts"),
        F.col("_reason").isNull().alias("ok"),
        F.col("_reason").alias("reason"),
    )
    temp = [*members, *typed, "_reason"]
    return stage.withColumn(into, out).drop(*temp)
