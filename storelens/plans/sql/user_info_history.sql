-- user_info_history: the exact result of the Spark query with its default parameters.
WITH entries AS (
  SELECT DISTINCT ON (entry_id) entry_id, executed_at, event_type, rows FROM binlog_entries
  WHERE entry_type = 'ROWDATA' AND schema_name = 'shop' AND table_name = 'user_info' AND event_type IN ('INSERT', 'UPDATE', 'DELETE')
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
spans AS (
  SELECT *, count(*) FILTER (NOT deleted) OVER (w ROWS UNBOUNDED PRECEDING) AS version, lead(executed_at) OVER w AS valid_to
  FROM keyed WHERE id IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY executed_at, entry_id, row_index)
)
SELECT id, version, executed_at AS valid_from, valid_to, entry_id,
       img['login_name'] AS login_name, img['gender'] AS gender, img['birthday'] AS birthday, img['user_level'] AS user_level,
       CASE WHEN img['phone_num'] IS NOT NULL THEN substr(img['phone_num'], 1, 4) || '*******' END AS phone_num,
       img['create_time'] AS create_time, img['operate_time'] AS operate_time
FROM spans WHERE NOT deleted
