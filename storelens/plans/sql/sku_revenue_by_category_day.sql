-- sku_revenue_by_category_day: the exact result of the Spark query with its default parameters.
SELECT CAST(timezone('UTC', d.create_time) AS DATE) AS dt, c.category1_id, c.category1_name,
       CAST(coalesce(sum(d.order_price * d.sku_num), 0) AS DECIMAL(18,2)) AS revenue,
       sum(d.sku_num) AS units, count(DISTINCT d.order_id) AS orders
FROM order_detail d
LEFT JOIN sku_info s ON s.id = d.sku_id
LEFT JOIN category_tree c ON c.category3_id = s.category3_id
GROUP BY 1, 2, 3
