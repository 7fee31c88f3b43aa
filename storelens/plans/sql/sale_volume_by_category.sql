-- sale_volume_by_category: the exact result of the Spark query with its default parameters.
SELECT sku_category1_name AS name, sum(sku_num) AS num
FROM sale_detail_daycount
WHERE dt = '2026-12-15' AND sku_category1_name IS NOT NULL
GROUP BY sku_category1_name
