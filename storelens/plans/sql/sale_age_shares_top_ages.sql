-- sale_age_shares_top_ages: the exact result of the Spark query with its default parameters.
WITH -- Search tokens: one Han character, or a maximal run of other letters and digits.
matches AS (
  SELECT s.*
  FROM sale_detail_daycount s,
       (SELECT regexp_extract_all(lower('gaming phone'), '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+') AS q) k
  WHERE len(k.q) > 0
    AND list_has_all(regexp_extract_all(lower(coalesce(s.sku_name, '')), '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+'), k.q)
    AND s.dt = '2026-12-15'
),
ages AS (SELECT CASE WHEN regexp_full_match(trim(user_age, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') THEN TRY_CAST(trim(user_age, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END AS age FROM matches),
total AS (SELECT count(*) AS total FROM ages),
top AS (SELECT age, count(*) AS n FROM ages WHERE age IS NOT NULL GROUP BY age ORDER BY n DESC, age ASC LIMIT 2),
bands AS (
  SELECT CASE WHEN age < 20 THEN 'under_20' WHEN age <= 30 THEN '20_to_30' ELSE 'over_30' END AS band, sum(n) AS n
  FROM top GROUP BY 1
),
labels AS (SELECT * FROM (VALUES (1, 'under_20'), (2, '20_to_30'), (3, 'over_30')) t(position, band))
SELECT l.position, l.band,
       coalesce(floor(coalesce(b.n, 0) * 1000.0 / nullif(total.total, 0) + 0.5) / 10, 0.0) AS value
FROM labels l LEFT JOIN bands b USING (band), total
