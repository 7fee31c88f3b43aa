WITH held AS (SELECT DISTINCT order_id, sku_id FROM order_detail WHERE sku_num >= 1),
per_sku AS (SELECT sku_id, count(*) AS n FROM held GROUP BY sku_id),
pairs AS (
    SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS orders
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku_id < b.sku_id
    GROUP BY ALL
)
SELECT sku_a, sku_b, orders, a.n AS orders_a, b.n AS orders_b,
    orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN per_sku a ON a.sku_id = sku_a JOIN per_sku b ON b.sku_id = sku_b
