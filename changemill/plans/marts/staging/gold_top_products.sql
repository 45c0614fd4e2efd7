-- Sales per category and product name, whatever became of the orders. Lines are summed per product before
-- the join, so a bestseller is one row there.
WITH sold AS (
  SELECT product_id, sum(quantity) AS units, sum(quantity * CAST(unit_price AS DECIMAL(18, 2))) AS amount
  FROM silver_order_items
  GROUP BY product_id
)
SELECT category, name AS product, sum(units) AS units, CAST(sum(amount) AS DECIMAL(28, 2)) AS amount
FROM sold JOIN silver_products ON id = product_id
GROUP BY category, name;
