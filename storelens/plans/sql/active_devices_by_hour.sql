-- active_devices_by_hour: the exact result of the Spark query with its default parameters.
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
hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h))
SELECT h.hour, count(DISTINCT l.mid) AS value
FROM hours h LEFT JOIN launches l ON l.log_hour = h.hour AND l.log_date = DATE '2026-12-15'
GROUP BY h.hour
