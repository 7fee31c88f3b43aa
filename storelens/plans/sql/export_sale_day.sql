-- export_sale_day: the exact result of the Spark query with its default parameters.
SELECT user_id, sku_id, user_gender, CASE WHEN regexp_full_match(trim(user_age, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') THEN TRY_CAST(trim(user_age, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END AS user_age, user_level,
       CAST(sku_price AS DECIMAL(18,2)) AS sku_price, sku_name, sku_tm_id, sku_category1_id, sku_category2_id,
       sku_category3_id, sku_category1_name, sku_category2_name, sku_category3_name, spu_id, sku_num,
       CAST(order_count AS BIGINT) AS order_count, CAST(order_amount AS DECIMAL(18,2)) AS order_amount, CAST(dt AS DATE) AS dt
FROM sale_detail_daycount WHERE dt = '2026-12-15'
