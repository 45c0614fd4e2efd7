"""DuckDB SQL for the ground truth that ``queries.predictions`` reports and is evaluated against."""

from changemill.queries.shared_sql import ORDER_DATE, to_cents, from_cents

_NON_CANCELLED_ORDERS = f"""(
    SELECT id AS order_id, customer_id, {ORDER_DATE} AS day, {to_cents("total_amount")} AS spent
    FROM silver_orders WHERE status <> 'cancelled' AND day IS NOT NULL)"""

_SALES_LINES = f"""(
    SELECT customer_id, product_id, category, day, quantity
    FROM silver_order_items JOIN {_NON_CANCELLED_ORDERS} USING (order_id) JOIN silver_products p ON p.id = product_id)"""

CANCELLATIONS = f"SELECT id, status = 'cancelled' AS cancelled FROM silver_orders WHERE {ORDER_DATE} >= '2025-04-01'"

PAST_AND_ACTUAL_VALUES = f"""
SELECT customer_id, {from_cents("sum(spent) FILTER (day < '2025-04-01')")} AS past_value,
  {from_cents("coalesce(sum(spent) FILTER (day BETWEEN '2025-04-01' AND '2025-06-30'), 0)")} AS actual_value
FROM {_NON_CANCELLED_ORDERS}
GROUP BY customer_id
HAVING past_value IS NOT NULL
"""

RECENCY_FREQUENCY_SPEND = f"""
SELECT customer_id, (max(max(day)) OVER () - max(day))::INT AS recency_days, count(*) AS orders,
  {from_cents("sum(spent)")} AS spend
FROM {_NON_CANCELLED_ORDERS}
GROUP BY customer_id
"""

PURCHASES = f"""
SELECT customer_id, product_id, day < '2025-04-01' AS is_past, min(day) AS first_day FROM {_SALES_LINES} GROUP BY ALL
"""

ACTUAL_AND_BASELINE_UNITS = f"""
SELECT category, forecast_date, coalesce(sum(quantity) FILTER (day = forecast_date), 0)::BIGINT AS actual_units,
  coalesce(sum(quantity) FILTER (DATE '2025-06-17' - day BETWEEN 1 AND 28), 0) / 28 AS baseline_units
FROM (SELECT *, DATE '2025-06-17' + unnest(range(14))::INT AS forecast_date FROM {_SALES_LINES})
WHERE category IS NOT NULL
GROUP BY category, forecast_date
HAVING min(day) < '2025-06-17'
"""
