-- late_order_audit: the exact result of the Spark query with its default parameters.
WITH -- Valid inserted orders: after images of order_info inserts, each entry once.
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
lags AS (
  SELECT create_date,
         greatest(CAST(floor((epoch_us(executed_at) - epoch_us(timezone('UTC', create_time))) / 1000000) AS BIGINT), 0) AS lag
  FROM orders
)
SELECT create_date, count(*) AS orders, count(*) FILTER (WHERE lag > 3600) AS late, max(lag) AS max_lag
FROM lags GROUP BY create_date
