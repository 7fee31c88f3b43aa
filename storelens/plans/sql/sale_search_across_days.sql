-- sale_search_across_days: the exact result of the Spark query with its default parameters.
WITH -- Search tokens: one Han character, or a maximal run of other letters and digits.
matches AS (
  SELECT s.*
  FROM sale_detail_daycount s,
       (SELECT regexp_extract_all(lower('gaming phone'), '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+') AS q) k
  WHERE len(k.q) > 0
    AND list_has_all(regexp_extract_all(lower(coalesce(s.sku_name, '')), '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+'), k.q)
    
)
SELECT dt, count(*) AS matches, sum(sku_num) AS units, CAST(sum(order_amount) AS DECIMAL(18,2)) AS amount
FROM matches GROUP BY dt
