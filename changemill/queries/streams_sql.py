"""The expected results of ``queries.streams`` in DuckDB SQL, computed as a single batch over all input."""

from changemill.queries.gold_sql import GOLD_DAILY_REVENUE
from changemill.queries.shared_sql import (
    IS_WELL_FORMED,
    LINE_CENTS,
    validated_log_ctes,
    decode_records,
    from_cents,
    is_latest_per_key,
    timestamp_from_ms,
    rounded_ratio,
    valid_changes,
)

STREAM_DEDUPE = f"WITH {validated_log_ctes()} SELECT DISTINCT source_table, id, ts_ms, lsn, op FROM sound WHERE id IS NOT NULL"

STREAM_CHANGE_RATES = f"""
SELECT source_table, {timestamp_from_ms("(floor(ts_ms / 900000)::BIGINT - back) * 900000")} AS window_start,
  count(*) FILTER (op = 'c') AS creates, count(*) FILTER (op = 'u') AS updates,
  count(*) FILTER (op = 'd') AS deletes, count(*) FILTER (op = 'r') AS snapshot_reads, max(lsn) AS max_lsn
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM {decode_records("cdc_records")})
WHERE {IS_WELL_FORMED}
GROUP BY ALL
"""

STREAM_QUALITY_ALERTS = f"""
WITH {validated_log_ctes()}
SELECT source_table, {timestamp_from_ms("floor(ts_ms / 3600000)::BIGINT * 3600000")} AS hour_start, count(*) AS events,
  count(*) FILTER (len(broken) > 0) AS quarantined, {rounded_ratio("100 * quarantined", "events", 3)} AS quarantine_pct,
  IF(100 * quarantined <= 5 * events, 'PASS', 'FAIL') AS status
FROM sound
GROUP BY 1, 2
"""

STREAM_DAILY_REVENUE = f"""
WITH silver_orders AS (SELECT * FROM {valid_changes("orders")} QUALIFY {is_latest_per_key("id")} AND op <> 'd')
{GOLD_DAILY_REVENUE}
"""

STREAM_ORDER_ITEM_MATCH = f"""
SELECT i.id AS item_id, i.ts_ms AS item_ts_ms, i.lsn AS item_lsn, o.ts_ms AS order_ts_ms, o.lsn AS order_lsn,
  order_id, customer_id, {from_cents(LINE_CENTS)} AS line_amount
FROM {valid_changes("order_items")} i
LEFT JOIN {valid_changes("orders")} o ON o.id = order_id AND o.op = 'c' AND abs(o.ts_ms - i.ts_ms) <= 600000
WHERE i.op = 'c'
"""

STREAM_ORDER_ENRICHMENT = f"""
WITH created AS (SELECT * FROM {valid_changes("orders")} WHERE op = 'c' QUALIFY {is_latest_per_key("id", "ts_ms, lsn")}),
kept AS (
  SELECT * FROM silver_customers WHERE is_current
  QUALIFY {is_latest_per_key("id", "effective_from DESC, tier DESC NULLS LAST, city DESC NULLS LAST")})
SELECT o.id, o.ts_ms, customer_id, total_amount,
  CASE WHEN c.op <> 'd' THEN c.tier WHEN c.op IS NULL THEN s.tier END AS tier,
  CASE WHEN c.op <> 'd' THEN c.city WHEN c.op IS NULL THEN s.city END AS city,
  CASE WHEN c.op <> 'd' THEN 'changes' WHEN c.op = 'd' THEN 'deleted' WHEN s.id IS NULL THEN 'unknown'
    ELSE 'silver' END AS found_in
FROM created o
LEFT JOIN {valid_changes("customers")} c ON c.id = customer_id AND (c.ts_ms, c.lsn) <= (o.ts_ms, o.lsn)
LEFT JOIN kept s ON s.id = customer_id
QUALIFY {is_latest_per_key("o.id", "c.ts_ms DESC, c.lsn DESC")}
"""

STREAM_UNPAID_ALERTS = f"""
WITH changes AS {valid_changes("orders")},
clocks AS (
  SELECT id, customer_id, total_amount, ts_ms AS placed_ms, ts_ms + 86400000 AS deadline_ms,
    (SELECT min(c.ts_ms) FROM changes c
     WHERE c.id = p.id AND (c.ts_ms, c.lsn) > (p.ts_ms, p.lsn) AND (c.op = 'd' OR c.status <> 'placed')) AS resolved_ms
  FROM (SELECT * FROM changes WHERE op = 'c' AND status = 'placed' QUALIFY {is_latest_per_key("id", "ts_ms, lsn")}) p)
SELECT * FROM clocks
WHERE coalesce(resolved_ms > deadline_ms, true) AND deadline_ms < (SELECT max(ts_ms) FROM changes)
"""

STREAM_EDIT_SESSIONS = """
WITH gaps AS (
  SELECT *, coalesce(ts_ms - lag(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms, lsn) > 1800000, true) AS opens
  FROM (SELECT DISTINCT * FROM customer_changes WHERE id IS NOT NULL))
SELECT id, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms, count(*) AS changes,
  count(*) FILTER (op = 'd') AS deletes, count(DISTINCT email) AS emails
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY id ORDER BY ts_ms, lsn) AS burst FROM gaps)
GROUP BY id, burst
"""
