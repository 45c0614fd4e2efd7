"""DuckDB SQL for the exact values that ``queries.estimates`` approximates."""

from changemill.queries.shared_sql import (
    ORDER_DATE,
    to_cents,
    validated_log_ctes,
    decode_records,
    from_cents,
    json_integer,
)

CHANGED_KEYS = f"""
WITH {validated_log_ctes()}
SELECT source_table, epoch_ms(ts_ms)::DATE AS change_date, count(*) AS events, count(DISTINCT id) AS changed_ids
FROM sound
WHERE id IS NOT NULL
GROUP BY source_table, ROLLUP (change_date)
"""

ROLLING_BUYERS = f"""
WITH dated AS (SELECT customer_id, {ORDER_DATE} AS day FROM silver_orders WHERE status <> 'cancelled')
SELECT order_date, count(*) FILTER (day = order_date) AS orders,
  count(DISTINCT customer_id) FILTER (day = order_date) AS buyers_1d,
  count(DISTINCT customer_id) FILTER (day > order_date - 7) AS buyers_7d,
  count(DISTINCT customer_id) AS buyers_30d
FROM (SELECT DISTINCT day AS order_date FROM dated) JOIN dated ON day BETWEEN order_date - 29 AND order_date
GROUP BY order_date
"""

SORTED_LAGS = f"""
SELECT topic, epoch_ms(arrival_ms)::DATE AS arrival_date, list_sort(list(arrival_ms - commit_ms)) AS lags
FROM (
  SELECT topic, epoch_us(kafka_ts) // 1000 AS arrival_ms, {json_integer("envelope", "source.ts_ms")} AS commit_ms
  FROM {decode_records("cdc_records")})
WHERE commit_ms IS NOT NULL
GROUP BY ALL
"""

KEY_COUNTS = """
SELECT topic, msg_key, sum(count(*)) OVER (PARTITION BY topic)::BIGINT AS topic_records, count(*) AS records
FROM cdc_records
WHERE msg_key IS NOT NULL
GROUP BY topic, msg_key
"""

LIFETIME_VALUES = f"""
SELECT customer_id, {from_cents(f"sum({to_cents('total_amount')})")} AS lifetime_value
FROM silver_orders
WHERE status <> 'cancelled' AND customer_id IN (SELECT id FROM silver_customers WHERE is_current)
GROUP BY customer_id
"""
