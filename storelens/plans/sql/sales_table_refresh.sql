WITH detail AS (
    SELECT user_id, sku_id, CAST(create_time AT TIME ZONE 'UTC' AS DATE) AS dt, sum(sku_num) AS units,
        CAST(coalesce(sum(order_price * sku_num), 0) AS DECIMAL(18, 2)) AS amount
    FROM order_detail GROUP BY ALL
),
named AS (SELECT d.*, s.sku_name IS NOT NULL AS searchable FROM detail d LEFT JOIN sku_info s ON s.id = d.sku_id)
SELECT dt, count(*) FILTER (searchable) AS stored, count(*) FILTER (NOT searchable) AS set_aside,
    count(DISTINCT user_id) FILTER (searchable) AS buyers,
    coalesce(sum(units) FILTER (searchable), 0) AS units,
    coalesce(sum(amount) FILTER (searchable), 0) AS order_amount
FROM named GROUP BY dt
