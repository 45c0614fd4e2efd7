"""The expected results of ``queries.trade`` in DuckDB SQL."""

from changemill.queries.shared_sql import (
    LINE_CENTS,
    ORDER_DATE,
    to_cents,
    from_cents,
    is_latest_per_key,
    valid_changes,
)

_STATUSES = ("placed", "paid", "shipped", "delivered", "cancelled", "refunded")

LIST_PRICE_AT_SALE = f"""
WITH lines AS (SELECT * FROM {valid_changes("order_items")} WHERE op = 'c' QUALIFY {is_latest_per_key("id", "ts_ms, lsn")})
SELECT l.id AS item_id, product_id, l.ts_ms, quantity, unit_price, IF(p.op <> 'd', price, NULL) AS list_price,
  IF(p.op <> 'd', p.ts_ms, NULL) AS priced_ts_ms,
  {from_cents(f"quantity * ({to_cents('list_price')} - {to_cents('unit_price')})")} AS discount
FROM lines l LEFT JOIN {valid_changes("products")} p ON p.id = product_id AND (p.ts_ms, p.lsn) <= (l.ts_ms, l.lsn)
QUALIFY {is_latest_per_key("l.id", "p.ts_ms DESC, p.lsn DESC")}
"""

ORDER_MILESTONES = f"""
SELECT id, last(c.status ORDER BY ts_ms, lsn) AS status,
  {", ".join(f"min(ts_ms) FILTER (op <> 'd' AND c.status = '{status}') AS {status}_ms" for status in _STATUSES)},
  paid_ms - placed_ms AS pay_wait_ms, delivered_ms - placed_ms AS delivery_ms, count(*) AS changes
FROM {valid_changes("orders")} c
GROUP BY id
HAVING last(op ORDER BY ts_ms, lsn) <> 'd'
"""

ORDER_MOVES = f"""
SELECT id, state AS from_state, lead(state) OVER w AS to_state, lead(ts_ms) OVER w - ts_ms AS waited
FROM (
  SELECT *, IF(op = 'd', 'deleted', status) AS state FROM {valid_changes("orders")}
  QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY ts_ms, lsn))
WINDOW w AS (PARTITION BY id ORDER BY ts_ms, lsn)
QUALIFY to_state IS NOT NULL
"""

STATUS_TRANSITIONS = f"""
SELECT from_state, to_state, count(*) AS moves, count(DISTINCT id) AS orders, avg(waited) AS mean_wait_ms,
  median(waited) AS median_wait_ms, max(waited) AS max_wait_ms
FROM ({ORDER_MOVES})
GROUP BY ALL
"""

DAILY_ORDER_BACKLOG = f"""
WITH days AS (SELECT DATE '2025-07-01' + range::INT AS backlog_date FROM range(92)),
lasting AS (
  SELECT *, lead(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms, lsn) AS until_ms FROM {valid_changes("orders")})
SELECT backlog_date, d.status, count(id) AS open_orders,
  {from_cents(f"coalesce(sum({to_cents('total_amount')}), 0)")} AS open_amount
FROM (
  SELECT *, epoch_ms((backlog_date + 1)::TIMESTAMP) AS midnight, unnest(['placed', 'paid', 'shipped']) AS status
  FROM days) d
LEFT JOIN lasting c
  ON c.status = d.status AND op <> 'd' AND ts_ms < midnight AND coalesce(until_ms, midnight) >= midnight
GROUP BY ALL
"""

REVENUE_ROLLUP = f"""
WITH lines AS (
  SELECT date_trunc('month', order_date)::DATE AS order_month, category, product_id, quantity, unit_price, order_id,
    customer_id
  FROM silver_order_items
  JOIN silver_products p ON p.id = product_id
  JOIN (SELECT *, {ORDER_DATE} AS order_date FROM silver_orders WHERE status <> 'cancelled') o ON o.id = order_id)
SELECT (3 - bit_count(grouping(order_month, category, product_id)))::INT AS depth, order_month, category, product_id,
  sum(quantity)::BIGINT AS units, {from_cents(f"sum({LINE_CENTS})")} AS revenue, count(DISTINCT order_id) AS orders,
  count(DISTINCT customer_id) AS buyers
FROM lines
GROUP BY ROLLUP (order_month, category, product_id)
HAVING count(*) > 0
"""

COHORT_LIFETIME_VALUE = f"""
WITH placed AS (
  SELECT customer_id, {to_cents("total_amount")} AS spent, date_trunc('month', {ORDER_DATE})::DATE AS order_month
  FROM silver_orders
  WHERE status <> 'cancelled' AND order_month IS NOT NULL),
members AS (
  SELECT customer_id, min(order_month) AS cohort_month, count(*) OVER (PARTITION BY min(order_month)) AS cohort_size
  FROM placed
  GROUP BY customer_id)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS month_index, cohort_size,
  count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
  {from_cents("sum(spent)")} AS revenue,
  {from_cents("sum(sum(spent)) OVER (PARTITION BY cohort_month ORDER BY order_month)")}
    / cohort_size AS value_per_customer
FROM placed JOIN members USING (customer_id)
GROUP BY cohort_month, order_month, cohort_size
"""

BASKETS = """
SELECT DISTINCT order_id, product_id FROM silver_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
"""

PRODUCT_PAIRS = f"""
WITH held AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM ({BASKETS}))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together, a.baskets AS baskets_a,
  b.baskets AS baskets_b, together / baskets_a AS confidence,
  together * (SELECT count(DISTINCT order_id) FROM held) / (baskets_a * baskets_b) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 2
"""
