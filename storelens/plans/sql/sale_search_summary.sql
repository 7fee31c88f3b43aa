-- sale_search_summary: the exact result of the Spark query with its default parameters.
WITH -- Search tokens: one Han character, or a maximal run of other letters and digits.
matches AS (
  SELECT s.*
  FROM sale_detail_daycount s,
       (SELECT regexp_extract_all(lower('gaming phone'), '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+') AS q) k
  WHERE len(k.q) > 0
    AND list_has_all(regexp_extract_all(lower(coalesce(s.sku_name, '')), '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+'), k.q)
    AND s.dt = '2026-12-15'
),
aged AS (
  SELECT user_gender,
         CASE WHEN regexp_full_match(trim(user_age, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(user_age, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END AS age
  FROM matches
),
counts AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE user_gender = 'M') AS m, count(*) FILTER (WHERE user_gender = 'F') AS f,
         count(*) FILTER (WHERE age < 20) AS a1, count(*) FILTER (WHERE age BETWEEN 20 AND 30) AS a2,
         count(*) FILTER (WHERE age > 30) AS a3
  FROM aged
)
SELECT total,
       coalesce(floor(m * 1000.0 / nullif(total, 0) + 0.5) / 10, 0.0) AS gender_m,
       coalesce(floor(f * 1000.0 / nullif(total, 0) + 0.5) / 10, 0.0) AS gender_f,
       coalesce(floor(a1 * 1000.0 / nullif(total, 0) + 0.5) / 10, 0.0) AS age_under_20,
       coalesce(floor(a2 * 1000.0 / nullif(total, 0) + 0.5) / 10, 0.0) AS age_20_to_30,
       coalesce(floor(a3 * 1000.0 / nullif(total, 0) + 0.5) / 10, 0.0) AS age_over_30
FROM counts
