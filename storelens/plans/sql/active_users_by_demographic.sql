-- active_users_by_demographic: the exact result of the Spark query with its default parameters.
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
active AS (SELECT DISTINCT log_date, uid FROM launches WHERE length(uid) > 0),
joined AS (
  SELECT a.log_date, a.uid, upper(u.gender) AS gender,
         CASE WHEN u.birthday IS NOT NULL THEN
           year(a.log_date) - year(u.birthday)
           - CASE WHEN month(a.log_date) < month(u.birthday)
                    OR (month(a.log_date) = month(u.birthday) AND day(a.log_date) < day(u.birthday)) THEN 1 ELSE 0 END
         END AS age
  FROM active a JOIN user_info u ON CAST(u.id AS VARCHAR) = a.uid
)
SELECT log_date, gender,
       CASE WHEN age < 20 THEN 'under_20' WHEN age <= 30 THEN '20_to_30' WHEN age > 30 THEN 'over_30' END AS band,
       count(*) AS users
FROM joined GROUP BY 1, 2, 3
