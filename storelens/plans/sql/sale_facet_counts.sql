-- sale_facet_counts: the exact result of the Spark query with its default parameters.
WITH -- Search tokens: one Han character, or a maximal run of other letters and digits.
matches AS (
  SELECT s.*
  FROM sale_detail_daycount s,
       (SELECT regexp_extract_all(lower('gaming phone'), '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+') AS q) k
  WHERE len(k.q) > 0
    AND list_has_all(regexp_extract_all(lower(coalesce(s.sku_name, '')), '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+'), k.q)
    AND s.dt = '2026-12-15'
),
counts AS (SELECT CAST(sku_category1_name AS VARCHAR) AS value, count(*) AS n FROM matches WHERE sku_category1_name IS NOT NULL GROUP BY 1),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, value ASC) AS INTEGER) AS rank, value, n FROM counts)
SELECT rank, value, n FROM ranked WHERE rank <= 5
