-- Products ranked by revenue within their category, with their share of it. Equal revenues share a rank.
--
-- One category may hold most of the catalogue, so it is never sorted in one task. Its distinct revenues are
-- numbered within bands that are 1% wide, and only the bands' counts and sums meet per category.
WITH levels AS (
  SELECT category, amount, int(signum(amount) * log1p(abs(amount)) * 100) AS band, sum(amount) AS level_total
  FROM staged
  GROUP BY category, amount
),
numbered AS (
  SELECT category, amount, band, row_number() OVER (PARTITION BY category, band ORDER BY amount DESC) AS in_band
  FROM levels
),
bands AS (
  SELECT
    category,
    band,
    sum(count(*)) OVER (PARTITION BY category ORDER BY band DESC) - count(*) AS above_band,
    sum(sum(level_total)) OVER (PARTITION BY category) AS category_total
  FROM levels
  GROUP BY category, band
)
SELECT
  s.category,
  s.product,
  s.units,
  double(s.amount) AS gross_revenue,
  int(b.above_band + n.in_band) AS rank_in_category,
  -- Cutting off at the third decimal first makes the rounding exact.
  double(round((s.amount * 100000 div nullif(b.category_total, 0)) * 0.001, 2)) AS category_share_pct
FROM staged s
JOIN numbered n ON n.category <=> s.category AND n.amount = s.amount
JOIN bands b ON b.category <=> n.category AND b.band = n.band;
