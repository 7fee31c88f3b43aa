-- event_counts_by_type: the exact result of the Spark query with its default parameters.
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
         CASE WHEN regexp_full_match(json_extract_string(j, '$.pgid'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(j, '$.pgid') AS INTEGER) END AS pgid,
         CASE WHEN regexp_full_match(json_extract_string(j, '$.npgid'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(j, '$.npgid') AS INTEGER) END AS npgid
  FROM parsed
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND json_extract_string(j, '$.type') = 'event'
    AND json_type(j, '$.mid') = 'VARCHAR' AND length(json_extract_string(j, '$.mid')) > 0
)
SELECT log_date, evid, count(*) AS events, count(DISTINCT mid) AS devices,
       count(DISTINCT CASE WHEN length(uid) > 0 THEN uid END) AS users
FROM event_rows GROUP BY log_date, evid
