-- Lifetime value and value decile per customer, under the customer's current version.
--
-- ntile() would sort all customers in one task. Their places are added up from three small sorts instead:
--   * of the bands of value. Each is 0.1% wide, so there are under 30,000 of them up to a trillion;
--   * of the cells in a band. A cell holds one value and a block of ids, which splits a very common value too;
--   * of the customers in a cell.
WITH customers AS (
  SELECT *, int(signum(amount) * log1p(abs(amount)) * 1000) AS band
  FROM staged
),
bands AS (
  SELECT
    band,
    sum(count(*)) OVER (ORDER BY band DESC) - count(*) AS above_band,
    sum(count(*)) OVER () AS total
  FROM customers
  GROUP BY band
),
cells AS (
  SELECT
    amount,
    id_block,
    sum(count(*)) OVER (PARTITION BY band ORDER BY amount DESC, id_block) - count(*) AS above_cell
  FROM customers
  GROUP BY band, amount, id_block
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY amount, id_block ORDER BY customer_id, name, city, tier) AS in_cell
  FROM customers
),
placed AS (
  SELECT
    *,
    above_band + above_cell + in_cell - 1 AS place,
    total div 10 AS decile_size,
    total % 10 AS larger_deciles
  FROM numbered JOIN cells USING (amount, id_block) JOIN bands USING (band)
)
SELECT
  customer_id,
  name,
  city,
  tier,
  orders,
  double(amount) AS lifetime_value,
  double(round((amount * 1000 div orders) * 0.001, 2)) AS avg_order_value,
  1 + int(CASE
    WHEN place < larger_deciles * (decile_size + 1) THEN place div (decile_size + 1)
    ELSE (place - larger_deciles) div decile_size
  END) AS value_decile
FROM placed;
