"""DuckDB SQL for the expected results of ``queries.resync``."""

from changemill.queries.shared_sql import (
    IS_WELL_FORMED,
    flatten_bronze,
    rebuilt_silver_ctes,
)


def _silver_with_deletes(deletes: str) -> str:
    """Return SQL that rebuilds silver with synthetic deletes, each ordered just before its log position."""
    return f"""
WITH keyed AS (
  SELECT DISTINCT source_table, op, ts_ms, lsn, id FROM {flatten_bronze("resync_log")} WHERE {IS_WELL_FORMED} AND id NOTNULL),
ids AS (SELECT DISTINCT source_table, id FROM keyed),
log AS (
  SELECT source_table, op, ts_ms, 2 * lsn::HUGEINT AS lsn, before_json, after_json FROM resync_log
  UNION ALL
  SELECT source_table, 'd', ts_ms, 2 * lsn::HUGEINT - 1, json_object('id', id)::VARCHAR, NULL FROM ({deletes})),
{rebuilt_silver_ctes("log")}
SELECT * FROM silver"""


SILVER_AFTER_TRUNCATES = _silver_with_deletes(
    "SELECT * FROM resync_log JOIN ids USING (source_table) WHERE op = 't'"
)

SILVER_AFTER_RECONCILIATION = _silver_with_deletes("""
  SELECT c.source_table, c.ts_ms, c.lsn, id
  FROM (
    SELECT source_table, ts_ms, lsn, first_id, last_id, coalesce(list(id) FILTER (id NOTNULL), []) AS held
    FROM snapshot_chunks LEFT JOIN (FROM keyed WHERE op = 'r') USING (source_table, ts_ms, lsn)
    GROUP BY source_table, ts_ms, lsn, first_id, last_id, row_count
    HAVING count(DISTINCT id) = row_count) c
  JOIN ids ON ids.source_table = c.source_table AND id BETWEEN first_id AND last_id
  WHERE NOT list_contains(held, id)""")

SILVER_FROM_COMPLETE_TRANSACTIONS = f"""
WITH whole AS (
  SELECT tx_id, count(DISTINCT tx_seq) FROM transaction_log GROUP BY tx_id
  INTERSECT
  SELECT tx_id, event_count FROM transaction_markers WHERE marker = 'END'),
released AS (SELECT * FROM transaction_log WHERE tx_id IS NULL OR tx_id IN (SELECT tx_id FROM whole)),
{rebuilt_silver_ctes("released")}
SELECT * FROM silver SEMI JOIN (FROM sound WHERE op IN ('c', 'r')) USING (source_table, id)
"""
