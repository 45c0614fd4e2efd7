"""DuckDB SQL for the expected results of ``queries.gold``."""

from changemill.queries.shared_sql import (
    LANDED_LINES,
    LINE_CENTS,
    ORDER_DATE,
    SHOP_RECORDS,
    TABLE_NAMES,
    to_cents,
    decode_records,
    from_cents,
    merged,
    rounded_ratio,
    rebuilt_silver_ctes,
)

_TOTAL_SPEND_CENTS = f"sum({to_cents('total_amount')})"

GOLD_DAILY_REVENUE = f"""
SELECT {ORDER_DATE} AS order_date, status, count(*) AS orders, {from_cents(_TOTAL_SPEND_CENTS)} AS revenue,
  {rounded_ratio(_TOTAL_SPEND_CENTS, "100 * count(*)", 2)} AS avg_order_value
FROM silver_orders
GROUP BY ALL
"""

GOLD_CUSTOMER_LTV = f"""
SELECT c.id AS customer_id, c.name, c.city, c.tier, count(*) AS orders, {from_cents("sum(spent)")} AS lifetime_value,
  {rounded_ratio("sum(spent)", "100 * count(*)", 2)} AS avg_order_value,
  ntile(10) OVER (
    ORDER BY sum(spent) DESC, c.id, c.name NULLS FIRST, c.city NULLS FIRST, c.tier NULLS FIRST)::INT AS value_decile
FROM silver_customers c
JOIN (SELECT customer_id, {to_cents("total_amount")} AS spent FROM silver_orders WHERE status <> 'cancelled') o
  ON o.customer_id = c.id AND c.is_current
GROUP BY 1, 2, 3, 4
"""

GOLD_TOP_PRODUCTS = f"""
SELECT category, product, units, {from_cents("sold")} AS gross_revenue,
  dense_rank() OVER (PARTITION BY category ORDER BY sold DESC)::INT AS rank_in_category,
  {rounded_ratio("100 * sold", "sum(sold) OVER (PARTITION BY category)", 2)} AS category_share_pct
FROM (
  SELECT category, name AS product, sum(quantity)::BIGINT AS units, sum({LINE_CENTS}) AS sold
  FROM (SELECT product_id AS id, quantity, unit_price FROM silver_order_items)
  JOIN (SELECT id, category, name FROM silver_products) USING (id)
  GROUP BY ALL)
"""

GOLD_BUILD = " UNION ALL ".join(
    f"SELECT '{name}' AS mart, count(*) AS mart_rows, {from_cents(f'sum({to_cents(column)})')} AS total FROM ({mart_sql})"
    for name, column, mart_sql in (
        ("gold_customer_ltv", "lifetime_value", GOLD_CUSTOMER_LTV),
        ("gold_daily_revenue", "revenue", GOLD_DAILY_REVENUE),
        ("gold_top_products", "gross_revenue", GOLD_TOP_PRODUCTS),
    )
)

ORDER_LINE_FACTS = rf"""
WITH dated AS (
  SELECT id, customer_id, status, {ORDER_DATE} AS order_date,
    CASE WHEN regexp_full_match(created_at, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
      THEN try_cast(created_at AS TIMESTAMPTZ) END AS ordered_at
  FROM silver_orders),
profiled AS (
  SELECT o.*, tier, city, effective_from
  FROM dated o LEFT JOIN silver_customers c
    ON c.id = customer_id AND effective_from <= ordered_at AND ordered_at < coalesce(effective_to, 'infinity')
  QUALIFY row_number() OVER (
    PARTITION BY o.id ORDER BY effective_from DESC, tier DESC NULLS LAST, city DESC NULLS LAST) = 1)
SELECT i.id AS item_id, order_id, product_id, quantity, {from_cents(LINE_CENTS)} AS line_amount, customer_id, status,
  order_date, category, tier, city, effective_from AS version_from
FROM silver_order_items i LEFT JOIN profiled o ON o.id = order_id LEFT JOIN silver_products p ON p.id = product_id
"""

DAILY_REVENUE_REFRESH = f"""
WITH sides AS (
  SELECT 0 AS is_new, created_at, status, {to_cents("total_amount")} AS spent FROM silver_orders
  UNION ALL
  SELECT 1, created_at, status, {to_cents("total_amount")} FROM {merged("orders")})
SELECT {ORDER_DATE} AS order_date, status, sum(is_new)::BIGINT AS orders, {from_cents("sum(is_new * spent)")} AS revenue,
  {rounded_ratio("sum(is_new * spent)", "100 * sum(is_new)", 2)} AS avg_order_value,
  sum(2 * is_new - 1)::BIGINT AS orders_delta, {from_cents("sum((2 * is_new - 1) * spent)")} AS revenue_delta
FROM sides
GROUP BY 1, 2
"""

_LAYERS_CTE = f"""
layers AS (
  SELECT 'silver' AS layer, source_table AS table_name,
    (SELECT count(*) FROM sound s WHERE s.source_table = t.source_table) AS events,
    (SELECT count(*) FROM sound s WHERE s.source_table = t.source_table AND len(broken) > 0) AS quarantined,
    (SELECT count(*) FROM silver s WHERE s.source_table = t.source_table) AS row_count,
    NULL::DOUBLE AS total
  FROM {TABLE_NAMES} t
  UNION ALL
  SELECT 'gold', mart, NULL, NULL, mart_rows, total FROM ({GOLD_BUILD}))"""

NIGHTLY_CONVERGENCE = f"""
WITH {rebuilt_silver_ctes()}, {_LAYERS_CTE},
judged AS (SELECT *, bool_and(100 * quarantined <= 5 * greatest(events, 1)) OVER () AS passed FROM layers)
SELECT layer, table_name, events, quarantined, IF(passed OR layer = 'silver', row_count, NULL) AS row_count,
  IF(passed, total, NULL) AS total, IF(passed, 'PASS', 'FAIL') AS gate_status
FROM judged
"""

LANDING_TO_GOLD = f"""
WITH {rebuilt_silver_ctes(decode_records(LANDED_LINES))}, {_LAYERS_CTE}
SELECT * FROM layers
UNION ALL
SELECT 'bronze', 'bronze', NULL, NULL, count(msg_value), NULL FROM cdc_records
"""

STREAM_TO_GOLD = (
    f"WITH {rebuilt_silver_ctes(decode_records(SHOP_RECORDS))} {GOLD_CUSTOMER_LTV}"
)
