-- sale_relevance_ranking: the exact result of the Spark query with its default parameters.
WITH day AS (
  SELECT *, regexp_extract_all(lower(coalesce(sku_name, '')), '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+') AS toks FROM sale_detail_daycount WHERE dt = '2026-12-15'
),
q AS (SELECT list_distinct(regexp_extract_all(lower('gaming phone'), '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+')) AS qt),
stats AS (SELECT count(*) AS n_rows, avg(len(toks)) AS avgdl FROM day),
qtok AS (SELECT unnest(qt) AS t FROM q),
dfs AS (SELECT qtok.t, (SELECT count(*) FROM day WHERE list_contains(day.toks, qtok.t)) AS n FROM qtok),
matches AS (SELECT day.* FROM day, q WHERE len(q.qt) > 0 AND list_has_all(day.toks, q.qt)),
terms AS (
  SELECT m.user_id, m.sku_id, m.rowid_ AS rid, d.t,
         ln(1 + (s.n_rows - d.n + 0.5) / (d.n + 0.5))
           * len(list_filter(m.toks, lambda x: x = d.t)) * 2.2
           / (len(list_filter(m.toks, lambda x: x = d.t)) + 1.2 * (0.25 + 0.75 * len(m.toks) / s.avgdl)) AS part
  FROM (SELECT *, row_number() OVER () AS rowid_ FROM matches) m, dfs d, stats s
),
scores AS (SELECT rid, round(sum(part), 6) AS score FROM terms GROUP BY rid),
scored AS (
  SELECT s.score, m.* FROM (SELECT *, row_number() OVER () AS rowid_ FROM matches) m JOIN scores s ON s.rid = m.rowid_
),
ranked AS (SELECT row_number() OVER (ORDER BY score DESC, user_id ASC, sku_id ASC) AS rank, * FROM scored)
SELECT rank, score, user_id, sku_id, sku_name FROM ranked
