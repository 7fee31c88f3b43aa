-- order_info_replica: the exact result of the Spark query with its default parameters.
WITH entries AS (
  SELECT DISTINCT ON (entry_id) entry_id, executed_at, event_type, rows FROM binlog_entries
  WHERE entry_type = 'ROWDATA' AND schema_name = 'shop' AND table_name = 'order_info' AND event_type IN ('INSERT', 'UPDATE', 'DELETE')
),
images AS (
  SELECT entry_id, executed_at, event_type, CAST(generate_subscripts(rows, 1) - 1 AS INTEGER) AS row_index, unnest(rows) AS r FROM entries
),
keyed AS (
  SELECT entry_id, executed_at, row_index, event_type = 'DELETE' AS deleted,
         map_from_entries(list_transform(r.after, lambda c: {'key': c.name, 'value': CASE WHEN c.is_null THEN NULL ELSE c.value END})) AS img,
         CASE WHEN event_type = 'DELETE'
              THEN map_from_entries(list_transform(r.before, lambda c: {'key': c.name, 'value': CASE WHEN c.is_null THEN NULL ELSE c.value END}))['id']
              ELSE map_from_entries(list_transform(r.after, lambda c: {'key': c.name, 'value': CASE WHEN c.is_null THEN NULL ELSE c.value END}))['id'] END AS id
  FROM images
),
last AS (
  SELECT id, arg_max_null({'deleted': deleted, 'img': img, 'entry_id': entry_id}, (executed_at, entry_id, row_index)) AS v
  FROM keyed WHERE id IS NOT NULL GROUP BY id
)
SELECT id, v.img['order_status'] AS order_status, v.img['user_id'] AS user_id,
       TRY_CAST(v.img['total_amount'] AS DECIMAL(18,2)) AS total_amount, v.img['create_time'] AS create_time,
       v.img['operate_time'] AS operate_time, v.img['tracking_no'] AS tracking_no,
       CASE WHEN v.img['consignee_tel'] IS NOT NULL THEN substr(v.img['consignee_tel'], 1, 4) || '*******' END AS consignee_tel,
       v.entry_id AS last_entry_id FROM last WHERE NOT v.deleted
