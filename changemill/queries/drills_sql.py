"""DuckDB SQL for the expected results of ``queries.drills``: the output of an uninterrupted run."""

from changemill.queries.gold_sql import GOLD_BUILD, GOLD_DAILY_REVENUE
from changemill.queries.shared_sql import (
    FIELDS,
    LINE_CENTS,
    SHOP_RECORDS,
    TABLE_NAMES,
    to_cents,
    decode_records,
    from_cents,
    merged,
    rebuilt_silver_ctes,
)

BRONZE_INGEST_RESTART = f"""
SELECT topic, kafka_partition, count(*) AS bronze_rows, count(DISTINCT kafka_offset) AS distinct_offsets,
  min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset, count(*) - count(ts_ms) AS undated_rows
FROM {decode_records(SHOP_RECORDS)}
GROUP BY ALL
"""

SILVER_UPSERT_RESTART = f"""
WITH {rebuilt_silver_ctes()}
SELECT t.source_table,
  (SELECT count(*) FROM sound s WHERE s.source_table = t.source_table AND len(broken) > 0) AS quarantined,
  count(id) AS silver_rows, count(id) FILTER (is_current IS NOT FALSE) AS live_ids,
  {from_cents(f"sum(coalesce({to_cents('price')}, {to_cents('total_amount')}, {LINE_CENTS}))")} AS total
FROM {TABLE_NAMES} t LEFT JOIN silver ON silver.source_table = t.source_table
GROUP BY t.source_table
"""

NIGHTLY_GATE_STOP = f"""
WITH first_night AS (
  WITH {rebuilt_silver_ctes("(SELECT * FROM bronze_log WHERE ingest_date < '2025-09-08')")} {GOLD_DAILY_REVENUE}),
{rebuilt_silver_ctes()},
gate AS (
  SELECT NOT EXISTS (
    SELECT source_table FROM sound GROUP BY 1 HAVING 100 * count(*) FILTER (len(broken) > 0) > count(*)) AS passed),
marts AS (
  SELECT *, 'FAIL' AS gate_status FROM first_night WHERE NOT (FROM gate)
  UNION ALL
  SELECT *, 'PASS' FROM ({GOLD_DAILY_REVENUE}) WHERE (FROM gate))
SELECT *, (SELECT count(*) FROM silver_orders) AS silver_orders_rows FROM marts
"""

_BRONZE_WITH_GAP = "(SELECT * FROM bronze_log WHERE (ingest_date BETWEEN '2025-09-05' AND '2025-09-07') IS NOT TRUE)"
_ORDER_STATE = "SELECT *, (customer_id, status, total_amount, created_at, updated_at) AS fields FROM silver_orders"

SILVER_RANGE_BACKFILL = f"""
SELECT coalesce(o.id, n.id) AS id, n.customer_id, n.status, n.total_amount, n.created_at, n.updated_at,
  CASE WHEN o.id IS NULL THEN 'inserted' WHEN n.id IS NULL THEN 'deleted'
    WHEN o.fields IS DISTINCT FROM n.fields THEN 'updated' ELSE 'unchanged' END AS repair
FROM (WITH {rebuilt_silver_ctes(_BRONZE_WITH_GAP)} {_ORDER_STATE}) o
FULL JOIN (WITH {rebuilt_silver_ctes()} {_ORDER_STATE}) n ON o.id = n.id
"""

_FIRST_WEEK_BRONZE = (
    "SELECT * FROM bronze_log WHERE kafka_ts < TIMESTAMPTZ '2025-09-08 00:00:00+00'"
)
_OLD_AND_NEW_COLUMNS = ", ".join(
    f"{side[0]}.{field} AS {side}_{field}"
    for side in ("old", "new")
    for field in FIELDS["orders"][1:]
)

SILVER_VERSION_DIFF = f"""
SELECT coalesce(o.id, n.id) AS id, CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd' ELSE 'u' END AS op,
  {_OLD_AND_NEW_COLUMNS}
FROM (WITH {rebuilt_silver_ctes(f"({_FIRST_WEEK_BRONZE})")} {_ORDER_STATE}) o
FULL JOIN (WITH {rebuilt_silver_ctes(f"({_FIRST_WEEK_BRONZE} OR ingest_date < '2025-09-08')")} {_ORDER_STATE}) n ON o.id = n.id
WHERE o.fields IS DISTINCT FROM n.fields
"""

SILVER_STREAM_HANDOVER = f"""
WITH {rebuilt_silver_ctes()}
SELECT id, name, email, city, tier, created_at, updated_at, effective_from, effective_to, is_current
FROM silver_customers
"""

SILVER_PUBLISH_ROLLBACK = f"""
SELECT stage, status, count(*) AS orders, {from_cents(f"sum({to_cents('total_amount')})")} AS revenue
FROM (
  SELECT unnest(['initial', 'aborted', 'rolled_back']) AS stage, status, total_amount FROM silver_orders
  UNION ALL
  SELECT 'replaced', status, total_amount FROM {merged("orders", "(FROM order_changes WHERE id IS NOT NULL)")})
GROUP BY ALL
"""

# Excludes the file count columns.
BRONZE_FOLDER_CONTENTS = """
SELECT nullif(source_table, '') AS source_table, ingest_date, count(*) AS bronze_rows,
  count(DISTINCT (topic, kafka_partition, kafka_offset)) AS records,
  sum(coalesce(strlen(before_json), 0) + coalesce(strlen(after_json), 0))::BIGINT AS payload_bytes
FROM bronze_log
GROUP BY ALL
"""


def _silver_and_mart_totals_sql(snapshot_label: str, bronze: str) -> str:
    return f"""(
    WITH {rebuilt_silver_ctes(bronze)}
    SELECT '{snapshot_label}' AS moment, mart AS table_name, mart_rows AS row_count, total FROM ({GOLD_BUILD})
    UNION ALL
    SELECT '{snapshot_label}', source_table, count(id), NULL FROM {TABLE_NAMES} LEFT JOIN silver USING (source_table)
    GROUP BY source_table)"""


CONSISTENT_SNAPSHOTS = f"""
{_silver_and_mart_totals_sql("mid_batch", "(FROM bronze_log WHERE kafka_ts < TIMESTAMPTZ '2025-09-08 00:00:00+00')")}
UNION ALL
{_silver_and_mart_totals_sql("afterwards", "bronze_log")}
"""
