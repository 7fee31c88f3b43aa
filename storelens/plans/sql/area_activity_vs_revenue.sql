-- area_activity_vs_revenue: the exact result of the Spark query with its default parameters.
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
-- Valid inserted orders: after images of order_info inserts, each entry once.
entries AS (
  SELECT DISTINCT ON (entry_id) entry_id, executed_at, rows
  FROM binlog_entries
  WHERE entry_type = 'ROWDATA' AND schema_name = 'shop' AND table_name = 'order_info' AND event_type = 'INSERT'
),
images AS (
  SELECT entry_id, executed_at, unnest(rows).after AS img FROM entries
),
fields AS (
  SELECT entry_id, executed_at,
         list_filter(img, lambda c: c.name = 'id')[1] AS f_id,
         list_filter(img, lambda c: c.name = 'user_id')[1] AS f_user,
         list_filter(img, lambda c: c.name = 'area')[1] AS f_area,
         list_filter(img, lambda c: c.name = 'total_amount')[1] AS f_amount,
         list_filter(img, lambda c: c.name = 'create_time')[1] AS f_time
  FROM images
),
vals AS (
  SELECT entry_id, executed_at,
         CASE WHEN NOT f_id.is_null THEN f_id.value END AS id,
         CASE WHEN NOT f_user.is_null THEN f_user.value END AS user_id,
         CASE WHEN NOT f_area.is_null THEN f_area.value END AS area,
         CASE WHEN NOT f_amount.is_null THEN f_amount.value END AS amount_text,
         CASE WHEN NOT f_time.is_null THEN f_time.value END AS time_text
  FROM fields
),
orders AS (
  SELECT entry_id, executed_at, id, user_id, area,
         TRY_CAST(amount_text AS DECIMAL(18,2)) AS total_amount,
         TRY_CAST(time_text AS TIMESTAMP) AS create_time,
         CAST(TRY_CAST(time_text AS TIMESTAMP) AS DATE) AS create_date,
         strftime(TRY_CAST(time_text AS TIMESTAMP), '%H') AS create_hour
  FROM vals
  WHERE id IS NOT NULL
    AND TRY_CAST(amount_text AS DECIMAL(18,2)) IS NOT NULL
    AND regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND TRY_CAST(time_text AS TIMESTAMP) IS NOT NULL
),
dau AS (
  SELECT log_date, mid, arg_min_null(log_hour, (event_time, log_id)) AS log_hour,
         arg_min_null(area, (event_time, log_id)) AS area
  FROM launches GROUP BY log_date, mid
),
dev AS (SELECT log_date AS day, area, count(*) AS devices FROM dau GROUP BY 1, 2),
rev AS (SELECT create_date AS day, area, count(*) AS orders, sum(total_amount) AS amount FROM orders GROUP BY 1, 2)
SELECT coalesce(d.day, r.day) AS day, CASE WHEN d.day IS NOT NULL THEN d.area ELSE r.area END AS area,
       coalesce(d.devices, 0) AS devices, coalesce(r.orders, 0) AS orders, CAST(coalesce(r.amount, 0) AS DOUBLE) AS amount
FROM dev d FULL JOIN rev r ON d.day = r.day AND d.area IS NOT DISTINCT FROM r.area
