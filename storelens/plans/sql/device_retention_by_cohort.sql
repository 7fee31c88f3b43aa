-- device_retention_by_cohort: the exact result of the Spark query with its default parameters.
WITH -- Launches: JSON-object startup logs whose mid is a non-empty JSON string.
parsed AS (
  SELECT log_id, received_at, CASE WHEN json_valid(body) THEN body::JSON END AS j
  FROM app_logs
),
launches AS (
  SELECT log_id,
         received_at AS event_time,
         CAST(timezone('UTC', received_at) AS DATE) AS log_date,
         strftime(timezone('UTC', received_at), '%H') AS log_hour,
         strftime(timezone('UTC', received_at), '%H:%M') AS log_hour_minute,
         json_extract_string(j, '$.mid') AS mid,
         json_extract_string(j, '$.uid') AS uid,
         json_extract_string(j, '$.os') AS os,
         json_extract_string(j, '$.area') AS area,
         json_extract_string(j, '$.ch') AS ch,
         json_extract_string(j, '$.vs') AS vs,
         json_extract_string(j, '$.appid') AS appid
  FROM parsed
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND json_extract_string(j, '$.type') = 'startup'
    AND json_type(j, '$.mid') = 'VARCHAR' AND length(json_extract_string(j, '$.mid')) > 0
),
pairs AS (SELECT DISTINCT mid, log_date FROM launches),
cohorts AS (SELECT mid, min(log_date) AS cohort_date FROM pairs GROUP BY mid),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM cohorts GROUP BY cohort_date),
last AS (SELECT max(log_date) AS last_date FROM pairs),
grid AS (
  SELECT s.cohort_date, CAST(k AS INTEGER) AS day_offset, s.cohort_size
  FROM sizes s, range(8) r(k), last
  WHERE s.cohort_date + CAST(k AS INTEGER) <= last.last_date
),
active AS (
  SELECT c.cohort_date, CAST(p.log_date - c.cohort_date AS INTEGER) AS day_offset, count(*) AS active
  FROM pairs p JOIN cohorts c USING (mid)
  WHERE p.log_date - c.cohort_date BETWEEN 0 AND 7
  GROUP BY 1, 2
)
SELECT g.cohort_date, g.day_offset, g.cohort_size, coalesce(a.active, 0) AS active,
       coalesce(a.active, 0) / g.cohort_size AS rate
FROM grid g LEFT JOIN active a USING (cohort_date, day_offset)
