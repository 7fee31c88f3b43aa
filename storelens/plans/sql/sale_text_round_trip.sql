-- sale_text_round_trip: the exact result of the Spark query with its default parameters.
WITH day AS (SELECT * FROM sale_detail_daycount WHERE dt = '2026-12-15'),
writable AS (SELECT * FROM day WHERE NOT (regexp_matches(coalesce(user_id, ''), '[&\r\n]') OR regexp_matches(coalesce(sku_id, ''), '[&\r\n]') OR regexp_matches(coalesce(user_gender, ''), '[&\r\n]') OR regexp_matches(coalesce(user_level, ''), '[&\r\n]') OR regexp_matches(coalesce(sku_name, ''), '[&\r\n]') OR regexp_matches(coalesce(sku_tm_id, ''), '[&\r\n]') OR regexp_matches(coalesce(sku_category1_id, ''), '[&\r\n]') OR regexp_matches(coalesce(sku_category2_id, ''), '[&\r\n]') OR regexp_matches(coalesce(sku_category3_id, ''), '[&\r\n]') OR regexp_matches(coalesce(sku_category1_name, ''), '[&\r\n]') OR regexp_matches(coalesce(sku_category2_name, ''), '[&\r\n]') OR regexp_matches(coalesce(sku_category3_name, ''), '[&\r\n]') OR regexp_matches(coalesce(spu_id, ''), '[&\r\n]') OR regexp_matches(coalesce(user_age, ''), '[&\r\n]')))
SELECT nullif(user_id, '') AS user_id, nullif(sku_id, '') AS sku_id, nullif(user_gender, '') AS user_gender, CASE WHEN regexp_full_match(trim(user_age, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') THEN TRY_CAST(trim(user_age, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END AS user_age, nullif(user_level, '') AS user_level,
       CAST(sku_price AS DECIMAL(18,2)) AS sku_price,
       nullif(sku_name, '') AS sku_name, nullif(sku_tm_id, '') AS sku_tm_id, nullif(sku_category1_id, '') AS sku_category1_id, nullif(sku_category2_id, '') AS sku_category2_id, nullif(sku_category3_id, '') AS sku_category3_id, nullif(sku_category1_name, '') AS sku_category1_name, nullif(sku_category2_name, '') AS sku_category2_name, nullif(sku_category3_name, '') AS sku_category3_name, nullif(spu_id, '') AS spu_id,
       sku_num, CAST(order_count AS BIGINT) AS order_count, CAST(order_amount AS DECIMAL(18,2)) AS order_amount,
       CAST(dt AS DATE) AS dt
FROM writable
