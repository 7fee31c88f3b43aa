-- heavy_hitter_items: the exact result of the Spark query with its default parameters.
WITH -- Events: JSON-object event logs whose mid is a non-empty JSON string, one row per log_id.
parsed AS (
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
  FROM parsed
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND json_extract_string(j, '$.type') = 'event'
    AND json_type(j, '$.mid') = 'VARCHAR' AND length(json_extract_string(j, '$.mid')) > 0
),
per_item AS (
  SELECT log_date, itemid, count(*) AS clicks FROM event_rows
  WHERE evid = 'item_click' AND itemid IS NOT NULL GROUP BY log_date, itemid
),
totals AS (SELECT log_date, sum(clicks) AS c FROM per_item GROUP BY log_date)
SELECT p.log_date, p.itemid, p.clicks AS clicks_estimate
FROM per_item p JOIN totals t USING (log_date)
WHERE p.clicks >= 0.01 * t.c
