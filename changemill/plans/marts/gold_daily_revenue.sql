-- Orders and revenue per day and status. The day is the date that created_at starts with, in whatever zone
-- it was written; orders without one are kept under a null day.
WITH days AS (
  SELECT
    try_cast(nullif(regexp_extract(created_at, r'\A\d{4}-\d\d-\d\d', 0), '') AS DATE) AS order_date,
    status,
    count(*) AS orders,
    sum(CAST(total_amount AS DECIMAL(18, 2))) AS amount
  FROM silver_orders
  GROUP BY ALL
)
SELECT
  order_date,
  status,
  orders,
  double(amount) AS revenue,
  -- Cutting off at tenths of a cent first makes the rounding exact.
  double(round((amount * 1000 div orders) * 0.001, 2)) AS avg_order_value
FROM days;
