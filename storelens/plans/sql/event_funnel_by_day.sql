-- event_funnel_by_day: the exact result of the Spark query with its default parameters.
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
         CASE WHEN regexp_full_match(json_extract_string(j, '$.pgid'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(j, '$.pgid') AS INTEGER) END AS pgid,
         CASE WHEN regexp_full_match(json_extract_string(j, '$.npgid'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(j, '$.npgid') AS INTEGER) END AS npgid
  FROM parsed2
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND json_extract_string(j, '$.type') = 'event'
    AND json_type(j, '$.mid') = 'VARCHAR' AND length(json_extract_string(j, '$.mid')) > 0
),
launched AS (SELECT DISTINCT log_date, mid FROM launches),
clicked AS (SELECT DISTINCT log_date, mid FROM event_rows WHERE evid = 'item_click'),
carted AS (SELECT DISTINCT log_date, mid FROM event_rows WHERE evid = 'cart_add')
SELECT l.log_date, count(*) AS launched, count(c.mid) AS clicked, count(CASE WHEN c.mid IS NOT NULL THEN a.mid END) AS carted
FROM launched l LEFT JOIN clicked c USING (log_date, mid) LEFT JOIN carted a USING (log_date, mid)
GROUP BY l.log_date
