-- build_sale_detail_daycount: the exact result of the Spark query with its default parameters.
WITH lines AS (
  SELECT user_id, sku_id, CAST(timezone('UTC', create_time) AS DATE) AS dt, order_id, sku_num, order_price * sku_num AS amount
  FROM order_detail
),
groups AS (
  SELECT user_id, sku_id, dt, sum(sku_num) AS sku_num, count(DISTINCT order_id) AS order_count,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS order_amount
  FROM lines GROUP BY 1, 2, 3
)
SELECT g.user_id, g.sku_id, g.dt, u.gender AS user_gender,
       CASE WHEN u.birthday IS NOT NULL THEN CAST(
         year(g.dt) - year(u.birthday)
         - CASE WHEN month(g.dt) < month(u.birthday) OR (month(g.dt) = month(u.birthday) AND day(g.dt) < day(u.birthday)) THEN 1 ELSE 0 END
       AS INTEGER) END AS user_age,
       u.user_level, s.price AS sku_price, s.sku_name, s.tm_id AS sku_tm_id, s.spu_id,
       c.category1_id AS sku_category1_id, c.category2_id AS sku_category2_id, c.category3_id AS sku_category3_id,
       c.category1_name AS sku_category1_name, c.category2_name AS sku_category2_name, c.category3_name AS sku_category3_name,
       g.sku_num, g.order_count, g.order_amount
FROM groups g
LEFT JOIN user_info u ON u.id = g.user_id
LEFT JOIN sku_info s ON s.id = g.sku_id
LEFT JOIN category_tree c ON c.category3_id = s.category3_id
