-- device_sessions: the exact result of the Spark query with its default parameters.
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
-- Events: JSON-object event logs whose mid is a non-empty JSON string, one row per log_id.
parsed2 AS (
  SELECT log_id, received_at, CASE WHEN json_valid(body) THEN body::JSON END AS j
  FROM app_logs
),
event_rows AS (
  SELECT DISTINCT ON (log_id) log_id,
         CAST(timezone('UTC', received_at) AS DATE) AS log_date,
         json_extract_string(j, '$.mid') AS mid,
         json_extract_string(j, '$.uid') AS uid,
         json_extract_string(j, '$.evid') AS evid,
         received_at AS event_time,
         strftime(timezone('UTC', received_at), '%H') AS log_hour,
         json_extract_string(j, '$.os') AS os,
         json_extract_string(j, '$.area') AS area,
         CASE WHEN regexp_full_match(json_extract_string(j, '$.itemid'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(j, '$.itemid') AS INTEGER) END AS itemid,
         CASE WHEN regexp_full_match(json_extract_string(j, '$.pgid'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(j, '$.pgid') AS INTEGER) END AS pgid,
         CASE WHEN regexp_full_match(json_extract_string(j, '$.npgid'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(j, '$.npgid') AS INTEGER) END AS npgid
  FROM parsed2
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND json_extract_string(j, '$.type') = 'event'
    AND json_type(j, '$.mid') = 'VARCHAR' AND length(json_extract_string(j, '$.mid')) > 0
),
acts AS (
  SELECT DISTINCT ON (log_id) log_id, mid, t, is_launch FROM (
    SELECT log_id, mid, event_time AS t, 1 AS is_launch FROM launches
    UNION ALL SELECT log_id, mid, event_time, 0 FROM event_rows
  )
),
flagged AS (
  SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM acts WINDOW w AS (PARTITION BY mid ORDER BY t, log_id)
),
numbered AS (SELECT *, sum(new_session) OVER (PARTITION BY mid ORDER BY t, log_id ROWS UNBOUNDED PRECEDING) AS sid FROM flagged)
SELECT mid, min(t) AS session_start, max(t) AS session_end, count(*) AS items, sum(is_launch) AS launches,
       count(*) - sum(is_launch) AS events
FROM numbered GROUP BY mid, sid
