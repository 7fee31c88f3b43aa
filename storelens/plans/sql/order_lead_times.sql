-- order_lead_times: the exact result of the Spark query with its default parameters.
WITH -- Valid inserted orders: after images of order_info inserts, each entry once.
entries AS (
  SELECT DISTINCT ON (entry_id) entry_id, executed_at, rows
  FROM binlog_entries
  WHERE entry_type = 'ROWDATA' AND schema_name = 'shop' AND table_name = 'order_info' AND event_type = 'INSERT'
),
images AS (
  SELECT entry_id, executed_at, generate_subscripts(rows, 1) AS place, unnest(rows).after AS img FROM entries
),
fields AS (
  SELECT entry_id, executed_at, place,
         list_filter(img, lambda c: c.name = 'id')[1] AS f_id,
         list_filter(img, lambda c: c.name = 'user_id')[1] AS f_user,
         list_filter(img, lambda c: c.name = 'area')[1] AS f_area,
         list_filter(img, lambda c: c.name = 'total_amount')[1] AS f_amount,
         list_filter(img, lambda c: c.name = 'create_time')[1] AS f_time,
         list_filter(img, lambda c: c.name = 'consignee')[1] AS f_consignee,
         list_filter(img, lambda c: c.name = 'consignee_tel')[1] AS f_tel,
         list_filter(img, lambda c: c.name = 'order_status')[1] AS f_status,
         list_filter(img, lambda c: c.name = 'payment_way')[1] AS f_pay
  FROM images
),
vals AS (
  SELECT entry_id, executed_at, place,
         CASE WHEN NOT f_id.is_null THEN f_id.value END AS id,
         CASE WHEN NOT f_user.is_null THEN f_user.value END AS user_id,
         CASE WHEN NOT f_area.is_null THEN f_area.value END AS area,
         CASE WHEN NOT f_amount.is_null THEN f_amount.value END AS amount_text,
         CASE WHEN NOT f_time.is_null THEN f_time.value END AS time_text,
         CASE WHEN NOT f_consignee.is_null THEN f_consignee.value END AS consignee,
         CASE WHEN NOT f_tel.is_null THEN f_tel.value END AS tel,
         CASE WHEN NOT f_status.is_null THEN f_status.value END AS order_status,
         CASE WHEN NOT f_pay.is_null THEN f_pay.value END AS payment_way
  FROM fields
),
orders AS (
  SELECT entry_id, executed_at, place, id, user_id, area, consignee, tel, order_status, payment_way,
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
created AS (
  SELECT DISTINCT ON (id) id, create_date, create_time FROM orders ORDER BY id, executed_at, entry_id, place
),
updates AS (
  SELECT executed_at, unnest(rows).after AS img FROM binlog_entries
  WHERE entry_type = 'ROWDATA' AND schema_name = 'shop' AND table_name = 'order_info' AND event_type = 'UPDATE'
),
statuses AS (
  SELECT executed_at, list_filter(img, lambda c: c.name = 'id')[1] AS i, list_filter(img, lambda c: c.name = 'order_status')[1] AS s FROM updates
),
reached AS (
  SELECT i.value AS id, s.value AS status, min(executed_at) AS reached_at FROM statuses WHERE NOT i.is_null AND NOT s.is_null GROUP BY ALL
)
SELECT create_date, status, any_value(n) AS orders, count(*) AS reached,
       median((epoch_us(reached_at) - epoch_us(create_time)) / 3.6e9) AS median_hours
FROM created JOIN reached USING (id) JOIN (SELECT create_date, count(*) AS n FROM created GROUP BY create_date) USING (create_date)
GROUP BY create_date, status
