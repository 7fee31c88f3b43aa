-- sale_day_validation: the exact result of the Spark query with its default parameters.
WITH counted AS (
  SELECT user_id, sku_id, user_gender, user_age, user_level, sku_price, sku_name, sku_tm_id, sku_category1_id, sku_category2_id, sku_category3_id, sku_category1_name, sku_category2_name, sku_category3_name, spu_id, sku_num, order_count, order_amount, dt, count(*) AS n FROM sale_detail_daycount WHERE dt = '2026-12-15' GROUP BY ALL
)
SELECT 'bad_age' AS rule, user_id, sku_id, user_age AS detail, n FROM counted
WHERE user_age IS NOT NULL AND (CASE WHEN regexp_full_match(trim(user_age, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') THEN TRY_CAST(trim(user_age, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END) IS NULL
UNION ALL
SELECT 'bad_gender', user_id, sku_id, user_gender, n FROM counted WHERE user_gender IS NULL OR user_gender NOT IN ('M', 'F')
UNION ALL
SELECT 'repeated_row', user_id, sku_id, NULL, n FROM counted WHERE n > 1
