"""DuckDB SQL for the expected results of ``queries.quality``."""

from changemill.queries.shared_sql import (
    CHANGE_TABLES,
    FIELDS,
    LINE_CENTS,
    RULES,
    get_failed_rules,
    to_cents,
    validated_log_ctes,
    from_cents,
    is_latest_per_key,
    rounded_ratio,
)

QUALITY_GATE = f"""
WITH worst AS (
  SELECT run_id, source_table, quarantined, greatest(events, 1) AS base
  FROM rebuild_stats
  WHERE source_table IS NOT NULL AND events IS NOT NULL AND quarantined IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY run_id
    ORDER BY quarantined / base DESC, list_position({list(FIELDS)}, source_table) NULLS LAST, source_table) = 1)
SELECT run_id, source_table AS worst_table, {rounded_ratio("100 * quarantined", "base", 3)} AS quarantine_pct,
  5.0::DOUBLE AS threshold_pct,
  CASE WHEN base IS NULL THEN 'ERROR' WHEN 100 * quarantined <= 5 * base THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT DISTINCT run_id FROM rebuild_stats) LEFT JOIN worst USING (run_id)
"""

# Excludes the write timestamp column.
QUARANTINED_ORDERS = f"""
SELECT op, ts_ms, lsn, {", ".join(FIELDS["orders"])}, array_to_string({get_failed_rules("orders")}, ',') AS dq_failures
FROM order_changes
WHERE len({get_failed_rules("orders")}) > 0
"""

CUSTOMERS_VALIDATION = f"""
SELECT id, op, ts_ms, lsn, email, {get_failed_rules("customers")} AS dq_failures FROM customer_changes
"""

RULE_FAILURE_REPORT = " UNION ALL ".join(f"""
SELECT '{table}' AS source_table, epoch_ms(ts_ms)::DATE AS change_date, rule_name, count(*) AS checked,
  count(*) FILTER (list_contains(broken, rule_name)) AS failed, count(*) FILTER (broken = [rule_name]) AS failed_alone,
  100 * failed / checked AS failed_pct
FROM (SELECT *, {get_failed_rules(table)} AS broken, unnest({list(RULES[table])}) AS rule_name FROM {changes})
WHERE op <> 'd'
GROUP BY 1, 2, 3
""" for table, changes in CHANGE_TABLES.items())

QUARANTINE_REPLAY = f"""
WITH repaired AS (
  SELECT * REPLACE (
      translate(trim(status, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS status),
    len({get_failed_rules("orders")}) > 0 AS was_invalid
  FROM (SELECT DISTINCT * FROM order_changes)),
judged AS (SELECT *, {get_failed_rules("orders")} AS broken FROM repaired)
SELECT id, ts_ms, lsn, status,
  CASE WHEN len(broken) > 0 THEN 'still_invalid' WHEN {is_latest_per_key("id, len(broken)")} THEN 'applied'
    ELSE 'superseded' END AS outcome,
  CASE WHEN len(broken) > 0 THEN array_to_string(broken, ',') END AS dq_failures
FROM judged
QUALIFY was_invalid
"""

STALE_SILVER_KEYS = f"""
WITH {validated_log_ctes()},
aged AS (
  SELECT *, row_number() OVER (PARTITION BY source_table, id ORDER BY ts_ms DESC, lsn DESC) AS age,
    len(broken) = 0 AS is_valid
  FROM (SELECT DISTINCT source_table, id, ts_ms, lsn, op, broken FROM sound WHERE id IS NOT NULL))
SELECT source_table, id, max(ts_ms) AS last_ts_ms, array_to_string(arg_min(broken, age), ',') AS dq_failures,
  max(ts_ms) FILTER (is_valid) AS valid_ts_ms, coalesce(min(age) FILTER (is_valid) - 1, count(*)) AS rejected_since,
  IF(arg_min(op, age) FILTER (is_valid) <> 'd', 'stale', 'missing') AS effect
FROM aged
GROUP BY 1, 2
HAVING NOT arg_min(is_valid, age)
"""

_CURRENT_CUSTOMERS = "(FROM silver_customers WHERE is_current)"

ORPHAN_REFERENCES = " UNION ALL ".join(
    f"""
SELECT '{relation}' AS relation, {foreign_key} AS parent_id, count(*) AS child_rows, min(id) AS first_child_id,
  {from_cents(f"sum({amount})")} AS amount
FROM {child_table} c
WHERE NOT EXISTS (FROM {parent_table} p WHERE p.id = c.{foreign_key})
GROUP BY 1, 2
"""
    for relation, child_table, foreign_key, amount, parent_table in (
        (
            "order_customer",
            "silver_orders",
            "customer_id",
            to_cents("total_amount"),
            _CURRENT_CUSTOMERS,
        ),
        ("item_order", "silver_order_items", "order_id", LINE_CENTS, "silver_orders"),
        (
            "item_product",
            "silver_order_items",
            "product_id",
            LINE_CENTS,
            "silver_products",
        ),
    )
)

ORDER_TOTAL_RECONCILIATION = f"""
WITH lines AS (
  SELECT order_id, count(*) AS n, sum({LINE_CENTS}) AS summed
  FROM silver_order_items WHERE order_id IS NOT NULL GROUP BY 1)
SELECT coalesce(id, order_id) AS order_id,
  CASE WHEN n IS NULL THEN 'no_lines' WHEN id IS NULL THEN 'no_order' ELSE 'mismatch' END AS finding,
  total_amount, coalesce(n, 0) AS line_count, {from_cents("coalesce(summed, 0)")} AS lines_total,
  {from_cents(f"{to_cents('total_amount')} - coalesce(summed, 0)")} AS difference
FROM silver_orders FULL JOIN lines ON id = order_id
WHERE {to_cents("total_amount")} IS DISTINCT FROM summed
"""
