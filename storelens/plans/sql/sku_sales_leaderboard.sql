-- sku_sales_leaderboard: the exact result of the Spark query with its default parameters.
WITH per_sku AS (
  SELECT dt, sku_category1_name, sku_id, CAST(sum(order_amount) AS DECIMAL(18,2)) AS amount, sum(sku_num) AS units
  FROM sale_detail_daycount GROUP BY dt, sku_category1_name, sku_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dt, sku_category1_name ORDER BY amount DESC, sku_id ASC) AS rank
  FROM per_sku
)
SELECT dt, sku_category1_name, CAST(rank AS INTEGER) AS rank, sku_id, amount, units FROM ranked WHERE rank <= 5
