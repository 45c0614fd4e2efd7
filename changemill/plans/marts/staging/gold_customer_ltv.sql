-- What each current customer has spent; refunded orders count. Both sides shrink to one row per customer
-- before they meet, so an account with countless orders is no burden on the join.
--
-- id_block is the number of the range, out of 1,000 about equally full ones, that holds the customer's id. It is found
-- by bisection, and stored here because quantile estimates may differ from one reading to the next.
WITH spending AS (
  SELECT customer_id, count(*) AS orders, sum(CAST(total_amount AS DECIMAL(18, 2))) AS amount
  FROM silver_orders
  WHERE status <> 'cancelled'
  GROUP BY customer_id
),
profiles AS (
  SELECT id AS customer_id, name, city, tier, count(*) AS current_rows
  FROM silver_customers
  WHERE is_current
  GROUP BY ALL
),
customers AS (
  SELECT *, (
    SELECT percentile_approx(id, from_json('[' || array_join(sequence(1, 999), 'e-3,') || 'e-3]', 'array<double>'))
    FROM silver_customers
  ) AS cuts
  FROM profiles JOIN spending USING (customer_id)
)
SELECT
  customer_id,
  name,
  city,
  tier,
  current_rows * orders AS orders,
  CAST(current_rows * amount AS DECIMAL(28, 2)) AS amount,
  aggregate(
    array(512, 256, 128, 64, 32, 16, 8, 4, 2, 1),
    0,
    (below, step) -> IF(get(cuts, below + step - 1) <= customer_id, below + step, below)
  ) AS id_block
FROM customers;
