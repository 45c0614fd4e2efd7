"""The expected results of ``queries.bronze`` in DuckDB SQL."""

from changemill.queries.shared_sql import (
    ALL_FIELDS,
    FIELDS,
    IS_DECLARED_TABLE,
    IS_WELL_FORMED,
    LANDED_LINES,
    SHOP_RECORDS,
    validated_log_ctes,
    decode_records,
    flatten_bronze,
    is_latest_per_key,
    json_object,
    json_integer,
)

# The serialization of the before and after images is unspecified, so compare them as parsed JSON.
BRONZE_INGEST_STREAM = f"""
SELECT topic, kafka_partition, kafka_offset, kafka_ts,
  op, ts_ms, source_table, lsn, before_json, after_json, ingest_date
FROM {decode_records(SHOP_RECORDS)}
"""

BRONZE_OF_LANDED_LINES = f"""
SELECT op, ts_ms, source_table, lsn, before_json, after_json, ingest_date FROM {decode_records(LANDED_LINES)}
"""

BRONZE_LOAD_FILES = f"""
SELECT source_table, ingest_date, op, count(*) AS bronze_rows, count(before_json) AS with_before,
  count(after_json) AS with_after, min(lsn) AS min_lsn, max(lsn) AS max_lsn
FROM {decode_records(LANDED_LINES)}
GROUP BY ALL
"""

FLATTEN_CHANGES = f"SELECT source_table, op, ts_ms, lsn, {ALL_FIELDS} FROM {flatten_bronze('bronze_log')}"

# All columns except the raw envelope, whose exact serialization is unspecified.
ENVELOPE_FIELDS = """
SELECT id, ts_ms, lsn, op,
  CASE WHEN op = 'd' THEN status WHEN op = 'u' AND id IS NOT NULL THEN lag(status) OVER w END AS before_status,
  CASE WHEN op = 'd' THEN total_amount
       WHEN op = 'u' AND id IS NOT NULL THEN lag(total_amount) OVER w END AS before_amount,
  CASE WHEN op <> 'd' THEN status END AS after_status,
  CASE WHEN op <> 'd' THEN total_amount END AS after_amount
FROM (SELECT DISTINCT * FROM order_changes)
WINDOW w AS (PARTITION BY id ORDER BY ts_ms, lsn)
"""

ENVELOPE_DEAD_LETTERS = f"""
SELECT DISTINCT topic, kafka_partition, kafka_offset,
  CASE
    WHEN msg_value IS NULL THEN 'tombstone'
    WHEN envelope IS NULL THEN 'not_json_object'
    WHEN ({IS_DECLARED_TABLE}) IS NOT TRUE THEN 'unknown_table'
    WHEN (op IN ('c', 'u', 'r', 'd')) IS NOT TRUE THEN 'unknown_op'
    WHEN ts_ms IS NULL OR lsn IS NULL THEN 'no_position'
    WHEN IF(op = 'd', {json_integer("envelope", "before.id")}, {json_integer("envelope", "after.id")}) IS NULL
      THEN 'no_key'
  END AS reason,
  msg_value
FROM {decode_records("cdc_records")}
WHERE reason IS NOT NULL
"""

BRONZE_HISTORY_FOLD = f"""
WITH {validated_log_ctes()}
SELECT source_table, id, ts_ms, lsn, op
FROM (SELECT *, ts_ms >= epoch_ms(TIMESTAMP '2025-09-08') AS recent FROM effective)
QUALIFY source_table = 'customers' OR recent
  OR row_number() OVER (PARTITION BY source_table, id, recent ORDER BY ts_ms DESC, lsn DESC) = 1
"""

CUSTOMER_ERASURE = f"""
WITH changes AS (
  SELECT *, {json_object("before_json")} AS earlier FROM {flatten_bronze("bronze_log")} WHERE source_table = 'customers'),
gone AS (SELECT id, ts_ms, lsn FROM changes WHERE {IS_WELL_FORMED} AND id IS NOT NULL QUALIFY {is_latest_per_key("id")} AND op = 'd')
SELECT op, c.ts_ms, c.lsn, c.id,
  {", ".join(f"CASE WHEN gone.id IS NULL AND c.id NOTNULL THEN {field} END AS {field}" for field in FIELDS["customers"][1:])}
FROM changes c LEFT JOIN gone ON gone.id = coalesce(c.id, {json_integer("earlier", "id")})
WHERE gone.id IS NULL OR (op = 'd' AND c.ts_ms = gone.ts_ms AND c.lsn = gone.lsn)
"""
