-- sku_name_tokens: the exact result of the Spark query with its default parameters.
WITH words AS (
  SELECT lower(word) AS w FROM analyzer_words WHERE length(word) > 0
),
pattern AS (
  SELECT coalesce(string_agg(regexp_replace(w, '([\\^$.|?*+()\[\]{}])', '\\\1', 'g'), '|' ORDER BY length(w) DESC, w DESC) || '|', '')
         || '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+' AS p
  FROM words
)
SELECT s.id AS sku_id, regexp_extract_all(lower(coalesce(s.sku_name, '')), pattern.p) AS tokens
FROM sku_info s, pattern
