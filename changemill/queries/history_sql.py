"""DuckDB SQL for the expected results of ``queries.history``."""

from changemill.queries.shared_sql import (
    is_latest_per_key,
    timestamp_from_ms,
    valid_changes,
    versions,
)

_FIELDS = "id, name, email, city, tier, created_at, updated_at"
_TRACKED_FIELDS_UNCHANGED = "(s.name, s.email, s.city, s.tier) IS NOT DISTINCT FROM (c.name, c.email, c.city, c.tier)"

CUSTOMERS_HISTORY_REBUILD = f"""
SELECT {_FIELDS}, effective_from, effective_to, is_current FROM {versions(valid_changes("customers"))}
"""

_HISTORY_AFTER_CHANGES = f"""
SELECT {_FIELDS}, effective_from, coalesce({timestamp_from_ms("closed_ms")}, effective_to) AS effective_to,
  is_current AND closed_ms IS NULL AS is_current
FROM (
  SELECT *,
    (SELECT min(ts_ms) FROM changes c WHERE c.id = s.id AND s.is_current AND (op = 'd' OR NOT {_TRACKED_FIELDS_UNCHANGED})) AS closed_ms
  FROM silver_customers s)
UNION ALL
SELECT {_FIELDS}, effective_from, effective_to, is_current
FROM {versions(f"(SELECT *, {is_latest_per_key('id', 'ts_ms, lsn')} AS is_first FROM changes)")} c
WHERE NOT (is_first AND EXISTS (FROM silver_customers s WHERE s.id = c.id AND s.is_current AND {_TRACKED_FIELDS_UNCHANGED}))
"""

CUSTOMERS_HISTORY_MERGE = f"""
WITH changes AS (SELECT * FROM {valid_changes("customers")} QUALIFY {is_latest_per_key("id")})
{_HISTORY_AFTER_CHANGES}
"""

CUSTOMERS_HISTORY_EXTEND = f"""
WITH changes AS (
  SELECT * FROM {valid_changes("customers")} c
  WHERE NOT EXISTS (
    FROM silver_customers s WHERE s.id = c.id AND {timestamp_from_ms("ts_ms")} <= greatest(effective_from, effective_to)))
{_HISTORY_AFTER_CHANGES}
"""

PRODUCT_PRICE_HISTORY = f"""
SELECT id, row_number() OVER w AS version_no, name, category, price, lag(price) OVER w AS previous_price,
  effective_from, effective_to, is_current
FROM {versions(valid_changes("products"), "price, category")}
WINDOW w AS (PARTITION BY id ORDER BY ts_ms, lsn)
"""

HISTORY_INTEGRITY_AUDIT = """
WITH numbered AS MATERIALIZED (
  SELECT *, row_number() OVER () AS n, coalesce(effective_to, 'infinity') AS ends FROM silver_customers),
judged AS (
  SELECT *, EXISTS (
    FROM numbered b
    WHERE b.id = a.id AND b.n <> a.n AND greatest(a.effective_from, b.effective_from) < least(a.ends, b.ends)) AS shared
  FROM numbered a)
SELECT id, count(*) AS versions, count(*) FILTER (is_current) AS current_rows,
  count(*) FILTER (effective_to < effective_from) AS inverted,
  count(*) FILTER (is_current = (effective_to IS NOT NULL)) AS flag_errors,
  count(*) FILTER (shared) AS overlapping
FROM judged
GROUP BY id
HAVING current_rows > 1 OR inverted > 0 OR flag_errors > 0 OR overlapping > 0
"""

TIER_MIGRATION = """
WITH months AS (SELECT (DATE '2024-07-01' + to_months(range::INT))::DATE AS day FROM range(13)),
states AS (
  SELECT id, day, coalesce(tier, '(none)') AS state
  FROM silver_customers JOIN months
    ON epoch_us(effective_from) <= epoch_us(day::TIMESTAMP)
    AND coalesce(epoch_us(effective_to) > epoch_us(day::TIMESTAMP), true)
  QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY effective_from DESC, tier DESC NULLS LAST) = 1),
later AS (SELECT id, (day - INTERVAL 1 MONTH)::DATE AS day, state FROM states)
SELECT day AS month_start, coalesce(states.state, '(absent)') AS from_tier,
  coalesce(later.state, '(absent)') AS to_tier, count(*) AS customers
FROM states FULL JOIN later USING (id, day)
WHERE day BETWEEN '2024-07-01' AND '2025-06-01'
GROUP BY ALL
"""

CUSTOMER_IDENTITY_GROUPS = """
WITH RECURSIVE uses AS (
  SELECT DISTINCT id,
    translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
  FROM silver_customers),
reached AS (
  SELECT id, id AS other FROM uses
  UNION
  SELECT r.id, b.id FROM reached r JOIN uses a ON a.id = r.other JOIN uses b USING (address) WHERE address <> '')
SELECT id, min(other) AS group_id, count(*) OVER (PARTITION BY min(other)) AS group_size FROM reached GROUP BY id
"""
