"""Reference SQL shared by the oracle statements of the plans.

The statements are plain SQL over tables registered under their own names
(``log_records``, ``positions``, ...) and serve as independent statements of
what each report returns. They are run by the test suite with DuckDB.
"""

# One row per distinct position of the log topic, with the parsed fields,
# validity and reject reason, and UTC day and hour for valid rows.
PARSED_LOG_SQL = """
parsed_raw AS (
  SELECT r.*, coalesce(try(json_valid(value) AND json_type(value) = 'OBJECT'), false) AS is_obj
  FROM (SELECT DISTINCT partition, "offset", "timestamp", value FROM log_records WHERE topic = 'ODS_BASE_LOG') r
),
parsed_types AS (
  SELECT *,
    CASE WHEN is_obj THEN try(json_type(value, '$.page')) END AS page_type,
    CASE WHEN is_obj THEN try(json_type(value, '$.page.last_page_id')) END AS last_type,
    CASE WHEN is_obj THEN try(json_type(value, '$.ts')) END AS ts_type
  FROM parsed_raw
),
parsed_fields AS (
  SELECT partition, "offset", "timestamp" AS ingest_ts, value, is_obj, page_type, ts_type,
    CASE WHEN is_obj AND try(json_type(value, '$.common.mid')) IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
         THEN try(json_extract_string(value, '$.common.mid')) END AS mid,
    CASE WHEN is_obj AND try(json_type(value, '$.common.uid')) IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
         THEN try(json_extract_string(value, '$.common.uid')) END AS uid,
    CASE WHEN is_obj AND try(json_type(value, '$.common.ar')) IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
         THEN try(json_extract_string(value, '$.common.ar')) END AS ar,
    CASE WHEN is_obj AND try(json_type(value, '$.common.ch')) IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
         THEN try(json_extract_string(value, '$.common.ch')) END AS ch,
    CASE WHEN is_obj AND try(json_type(value, '$.common.vc')) IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
         THEN try(json_extract_string(value, '$.common.vc')) END AS vc,
    coalesce(page_type = 'OBJECT', false) AS has_page,
    CASE WHEN page_type = 'OBJECT' AND last_type IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
         THEN try(json_extract_string(value, '$.page.last_page_id')) END AS last_page_id,
    coalesce(page_type = 'OBJECT' AND (last_type IS NULL OR last_type = 'NULL'
         OR (last_type = 'VARCHAR' AND try(json_extract_string(value, '$.page.last_page_id')) = '')), false) AS is_entry,
    CASE WHEN ts_type IN ('VARCHAR', 'UBIGINT', 'BIGINT')
          AND regexp_full_match(try(json_extract_string(value, '$.ts')), '-?[0-9]+')
         THEN TRY_CAST(try(json_extract_string(value, '$.ts')) AS BIGINT) END AS ts
  FROM parsed_types
),
parsed AS (
  SELECT *,
    CASE WHEN NOT is_obj THEN 'not_json'
         WHEN ts_type IS NULL OR ts_type = 'NULL' THEN 'no_ts'
         WHEN ts IS NULL OR ts < 0 OR ts >= 253402300800000 THEN 'bad_ts'
         WHEN page_type IS NOT NULL AND page_type NOT IN ('NULL', 'OBJECT') THEN 'bad_page'
         WHEN is_entry AND mid IS NULL THEN 'no_mid' END AS reason
  FROM parsed_fields
),
events AS (
  SELECT *, strftime(epoch_ms(ts), '%Y-%m-%d') AS dt, strftime(epoch_ms(ts), '%H') AS hr
  FROM parsed WHERE reason IS NULL
),
entries AS (SELECT * FROM events WHERE is_entry),
dau AS (
  SELECT mid, uid, ar, ch, vc, dt, hr, ts FROM entries
  QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts, partition, "offset") = 1
)
"""


def with_parsed(body: str) -> str:
    """Prefix a statement with the parsed-log CTEs."""
    return "WITH " + PARSED_LOG_SQL.strip() + "\n" + body.strip()
