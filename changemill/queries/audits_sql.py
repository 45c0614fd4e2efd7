"""The expected results of ``queries.audits`` in DuckDB SQL."""

from changemill.queries.shared_sql import (
    ALL_FIELDS,
    FIELDS,
    IS_WELL_FORMED,
    MONEY_FIELDS,
    validated_log_ctes,
    flatten_bronze,
    is_latest_per_key,
    json_object,
    extract_typed_field,
)

_DECLARED_FIELDS = [
    f"{table}.{field}" for table, fields in FIELDS.items() for field in fields
]
_COMPARED_FIELDS = {
    table: [field for field in fields if field != "updated_at"]
    for table, fields in FIELDS.items()
}


def _field_as_text(json_expr: str, field: str) -> str:
    return f"({extract_typed_field(json_expr, field)}){'::DECIMAL(18, 2)' if field in MONEY_FIELDS else ''}::VARCHAR"


def _field_diff_struct(field: str) -> str:
    return f"{{field_name: '{field}', old_value: {_field_as_text('earlier', field)}, new_value: {_field_as_text('later', field)}}}"


# SQL expression listing the compared fields that differ between the JSON objects `earlier` and `later`.
_FIELD_DIFFS = f"""list_filter(
  CASE source_table
    {" ".join(f"WHEN '{table}' THEN [{', '.join(map(_field_diff_struct, fields))}]" for table, fields in _COMPARED_FIELDS.items())}
  END,
  lambda x: x.old_value IS DISTINCT FROM x.new_value)"""

SCHEMA_DRIFT_REPORT = f"""
WITH objects AS (
  SELECT source_table, ts_ms, {json_object("after_json")} AS image FROM bronze_log
  WHERE {IS_WELL_FORMED} AND image IS NOT NULL),
fields AS (
  SELECT *, json_type(image, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')) AS kind
  FROM (SELECT *, unnest(list_distinct(json_keys(image))) AS field_name FROM objects))
SELECT source_table, field_name, source_table || '.' || field_name IN {_DECLARED_FIELDS} AS declared, count(*) AS present,
  (SELECT count(*) FROM objects o WHERE o.source_table = f.source_table) - count(*) AS absent,
  count(*) FILTER (kind = 'NULL') AS null_values,
  count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_values,
  count(*) FILTER (kind = 'VARCHAR') AS string_values,
  count(*) FILTER (kind IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS other_values,
  min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM fields f
GROUP BY source_table, field_name
"""

OFFSET_GAPS = """
SELECT topic, kafka_partition, lag(kafka_offset) OVER w + 1 AS first_missing, kafka_offset - 1 AS last_missing,
  kafka_offset - first_missing AS missing_records, lag(kafka_ts) OVER w AS before_ts, kafka_ts AS after_ts
FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts FROM cdc_records)
WINDOW w AS (PARTITION BY topic, kafka_partition ORDER BY kafka_offset)
QUALIFY missing_records > 0
"""

LATE_ARRIVAL_REPORT = """
WITH timed AS (
  SELECT topic, kafka_partition, count(*) AS copies,
    max(ts_ms) OVER (
      PARTITION BY topic, kafka_partition ORDER BY kafka_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - ts_ms AS lateness
  FROM bronze_log
  GROUP BY topic, kafka_partition, kafka_offset, ts_ms)
SELECT topic, kafka_partition, count(*) AS records, (sum(copies) - count(*))::BIGINT AS replayed,
  count(*) FILTER (lateness > 0) AS late_records, count(*) FILTER (lateness > 3600000) AS late_over_hour,
  coalesce(max(lateness) FILTER (lateness > 0), 0) AS max_late_ms
FROM timed
GROUP BY ALL
"""

BEFORE_IMAGE_BREAKS = f"""
WITH {validated_log_ctes()},
chained AS (
  SELECT source_table, id, lsn, op, ts_ms, lag(lsn) OVER w AS previous_lsn,
    lag({json_object("after_json")}) OVER w AS earlier, {json_object("before_json")} AS later
  FROM (SELECT * FROM sound WHERE id IS NOT NULL QUALIFY {is_latest_per_key("source_table, id, lsn", "ts_ms")})
  WINDOW w AS (PARTITION BY source_table, id ORDER BY ts_ms, lsn)
  QUALIFY op IN ('u', 'd') AND later IS NOT NULL AND lag(op) OVER w <> 'd')
SELECT source_table, id, lsn, op, ts_ms, previous_lsn,
  array_to_string(list_transform({_FIELD_DIFFS}, lambda x: x.field_name), ',') AS differing
FROM chained
WHERE differing <> ''
"""

COLUMN_CHANGE_AUDIT = f"""
WITH {validated_log_ctes()},
updates AS (
  SELECT source_table, id, ts_ms, lsn, {json_object("before_json")} AS earlier, image AS later
  FROM sound
  WHERE op = 'u' AND id IS NOT NULL AND earlier IS NOT NULL
  QUALIFY {is_latest_per_key("source_table, id, ts_ms, lsn")})
SELECT source_table, id, ts_ms, lsn, unnest({_FIELD_DIFFS}, recursive := true) FROM updates
"""

EMPTY_UPDATE_REPORT = f"""
WITH {validated_log_ctes()},
updates AS (
  SELECT source_table, ts_ms, {json_object("before_json")} AS earlier, image AS later
  FROM sound
  WHERE op = 'u' AND id IS NOT NULL AND earlier IS NOT NULL)
SELECT source_table, epoch_ms(ts_ms)::DATE AS change_date, count(*) AS updates,
  count(*) FILTER (len({_FIELD_DIFFS}) = 0) AS empty, 100 * empty / count(*) AS empty_pct
FROM updates
GROUP BY source_table, change_date
"""

RESTATEMENT_HORIZON = f"""
SELECT *,
  100 * (sum(changes) OVER (PARTITION BY source_table ORDER BY days_late)
    / sum(changes) OVER (PARTITION BY source_table)) AS complete_pct
FROM (
  SELECT source_table,
    greatest(make_timestamp(epoch_us(kafka_ts))::DATE - epoch_ms(ts_ms)::DATE, 0)::INT AS days_late,
    count(*) AS changes
  FROM (
    SELECT source_table, id, ts_ms, lsn, min(kafka_ts) AS kafka_ts
    FROM {flatten_bronze("bronze_log")} WHERE {IS_WELL_FORMED} GROUP BY ALL)
  GROUP BY ALL)
"""

SOURCE_FRESHNESS = f"""
WITH hours AS (
  SELECT source_table, epoch_us(kafka_ts) // 3600000000 AS hour, count(*) AS changes, max(ts_ms) AS newest_ms
  FROM bronze_log WHERE {IS_WELL_FORMED} GROUP BY ALL)
SELECT h.source_table, make_timestamptz(h.hour * 3600000000) AS hour_start, h.changes,
  (h.hour + 1) * 3600000 - max(o.newest_ms) FILTER (o.hour <= h.hour) AS staleness_ms,
  coalesce(min(o.hour) FILTER (o.hour > h.hour), (SELECT epoch_us(max(kafka_ts)) // 3600000000 + 1 FROM bronze_log))
    - h.hour - 1 AS silent_hours,
  max(o.hour) = h.hour AND h.hour < (SELECT epoch_us(max(kafka_ts)) // 3600000000 FROM bronze_log) AS still_silent
FROM hours h JOIN hours o USING (source_table)
GROUP BY h.source_table, h.hour, h.changes
"""

STREAM_REBUILD_DRIFT = f"""
WITH {validated_log_ctes()},
valid AS (SELECT *, ({ALL_FIELDS}) AS fields FROM sound WHERE id IS NOT NULL AND len(broken) = 0),
c AS (SELECT * FROM valid QUALIFY {is_latest_per_key("source_table, id")}),
a AS (
  SELECT * FROM valid
  QUALIFY {is_latest_per_key("source_table, id", "kafka_ts DESC, topic DESC, kafka_partition DESC, kafka_offset DESC")})
SELECT source_table, id,
  CASE WHEN c.op = 'd' AND a.op <> 'd' THEN 'revived' WHEN c.op <> 'd' AND a.op = 'd' THEN 'lost'
    WHEN c.op <> 'd' AND c.fields IS DISTINCT FROM a.fields THEN 'outdated' END AS drift,
  c.ts_ms AS committed_ts_ms, c.lsn AS committed_lsn, a.ts_ms AS arrived_ts_ms, a.lsn AS arrived_lsn
FROM c JOIN a USING (source_table, id)
WHERE drift IS NOT NULL
"""

STREAM_HEALTH_REPORT = """
WITH events AS (SELECT DISTINCT *, log_event = 'query_progress' AND batch_id IS NOT NULL AS ran FROM stream_progress),
summed AS (
  SELECT query_id, min(query_name) AS query_name, count(*) FILTER (log_event = 'query_started') AS starts,
    count(error_text) FILTER (log_event = 'query_terminated') AS failures, count(*) FILTER (ran) AS attempts,
    count(DISTINCT batch_id) FILTER (ran) AS batches, coalesce(sum(input_rows) FILTER (ran), 0)::BIGINT AS input_rows,
    list(trigger_ms ORDER BY trigger_ms) FILTER (ran AND trigger_ms IS NOT NULL) AS times,
    count(*) FILTER (ran AND trigger_ms > 10000) AS overruns
  FROM events
  GROUP BY query_id)
SELECT * EXCLUDE (times, overruns), times[ceil(len(times) * 50 / 100)::INT] AS p50_trigger_ms,
  times[ceil(len(times) * 95 / 100)::INT] AS p95_trigger_ms, overruns
FROM summed
"""

STREAM_SLOW_SPELLS = """
WITH tries AS (
  SELECT query_id, logged_at, max(trigger_ms) AS took,
    row_number() OVER (PARTITION BY query_id ORDER BY logged_at)
      - row_number() OVER (PARTITION BY query_id, max(trigger_ms) > 10000 ORDER BY logged_at) AS spell
  FROM stream_progress
  WHERE log_event = 'query_progress' AND trigger_ms IS NOT NULL
  GROUP BY query_id, logged_at)
SELECT query_id, min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at, count(*) AS attempts,
  max(took) AS worst_trigger_ms, sum(took - 10000)::BIGINT AS behind_ms
FROM tries
WHERE took > 10000
GROUP BY query_id, spell
HAVING count(*) >= 3
"""

BATCH_COST_MODEL = """
SELECT query_id, count(*) AS batches, regr_intercept(trigger_ms, input_rows) AS fixed_ms,
  regr_slope(trigger_ms, input_rows) AS ms_per_row,
  CASE WHEN count(DISTINCT trigger_ms) > 1 THEN corr(trigger_ms, input_rows) ** 2 END AS r_squared,
  CASE WHEN 10000 - fixed_ms > 0 AND ms_per_row > 0 THEN (10000 - fixed_ms) / ms_per_row END AS rows_per_trigger
FROM (SELECT DISTINCT * FROM stream_progress)
WHERE log_event = 'query_progress' AND input_rows IS NOT NULL AND trigger_ms IS NOT NULL
GROUP BY query_id
HAVING count(DISTINCT input_rows) > 1
"""
