"""The expected results of ``queries.silver`` in DuckDB SQL."""

from changemill.queries.history_sql import CUSTOMERS_HISTORY_MERGE
from changemill.queries.shared_sql import (
    ALL_FIELDS,
    CHANGE_TABLES,
    FIELDS,
    get_failed_rules,
    validated_log_ctes,
    is_latest_per_key,
    merged,
    rebuilt_silver_ctes,
    extract_typed_field,
    valid_changes,
)

SILVER_TABLES = f"WITH {rebuilt_silver_ctes()} SELECT * FROM silver"

LATEST_PER_COMPOSITE_KEY = f"""
SELECT order_id, product_id, id, op, ts_ms, lsn, quantity, unit_price
FROM order_item_changes
QUALIFY {is_latest_per_key("order_id, product_id", "ts_ms DESC, lsn DESC, id DESC NULLS LAST")}
"""

ORDERS_MERGE = f"SELECT * FROM {merged('orders')}"

SILVER_MERGE_BATCH = " UNION ALL ".join(f"""
SELECT '{table}' AS source_table,
  (SELECT count(*) FROM {CHANGE_TABLES[table]}) AS events,
  (SELECT count(*) FROM {CHANGE_TABLES[table]} WHERE len({get_failed_rules(table)}) > 0) AS quarantined,
  count(*) FILTER (op <> 'd' AND s.id IS NULL) AS inserted,
  count(*) FILTER (op <> 'd' AND s.id IS NOT NULL AND s.image IS DISTINCT FROM c.image) AS updated,
  count(*) FILTER (op <> 'd' AND s.image IS NOT DISTINCT FROM c.image) AS unchanged,
  count(*) FILTER (op = 'd' AND s.id IS NOT NULL) AS deleted,
  count(*) FILTER (op = 'd' AND s.id IS NULL) AS missed_deletes,
  (SELECT count(*) FROM {merged(table)}) AS silver_rows
FROM (SELECT id, op, ({", ".join(FIELDS[table])}) AS image FROM {valid_changes(table)} QUALIFY {is_latest_per_key("id")}) c
LEFT JOIN (SELECT id, ({", ".join(FIELDS[table])}) AS image FROM silver_{table}) s ON s.id = c.id
""" for table in ("products", "orders", "order_items"))

NET_CHANGE_FEED = f"""
SELECT coalesce(o.id, n.id) AS id,
  CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd' ELSE 'u' END AS op,
  o.name AS old_name, o.category AS old_category, o.price AS old_price, o.created_at AS old_created_at,
  n.name AS new_name, n.category AS new_category, n.price AS new_price, n.created_at AS new_created_at
FROM silver_products o FULL JOIN {merged("products")} n ON o.id = n.id
WHERE (o.id, o.name, o.category, o.price, o.created_at)
  IS DISTINCT FROM (n.id, n.name, n.category, n.price, n.created_at)
"""

ORDERS_AS_OF = f"""
WITH {validated_log_ctes()}
SELECT as_of, id, customer_id, status, total_amount, created_at, updated_at, ts_ms
FROM (SELECT *, unnest([DATE '2025-09-04', DATE '2025-09-08', DATE '2025-09-12']) AS as_of FROM effective)
WHERE source_table = 'orders' AND ts_ms < epoch_ms(as_of::TIMESTAMP)
QUALIFY {is_latest_per_key("as_of, id")} AND op <> 'd'
"""

SILVER_SCHEMA_UPGRADE = f"""
WITH {validated_log_ctes()}
SELECT id, customer_id, status, total_amount, created_at, updated_at,
  {extract_typed_field("image", "channel")} AS channel, {extract_typed_field("image", "gift_note")} AS gift_note
FROM sound
WHERE source_table = 'orders' AND id IS NOT NULL AND len(broken) = 0
QUALIFY {is_latest_per_key("id")} AND op <> 'd'
"""

_MERGED_SQL_BY_TABLE = {
    "customers": f"({CUSTOMERS_HISTORY_MERGE})",
    **{x: merged(x) for x in FIELDS if x != "customers"},
}

MERGED_SILVER_TABLES = f"""
SELECT source_table, {ALL_FIELDS}, effective_from::TIMESTAMPTZ AS effective_from,
  effective_to::TIMESTAMPTZ AS effective_to, is_current
FROM ({" UNION ALL BY NAME ".join(f"SELECT '{name}' AS source_table, * FROM {sql}" for name, sql in _MERGED_SQL_BY_TABLE.items())})
"""
