-- change_log_rows: the exact result of the Spark query with its default parameters.
WITH entries AS (
  SELECT DISTINCT ON (entry_id) * FROM binlog_entries WHERE entry_type = 'ROWDATA'
),
images AS (
  SELECT entry_id, executed_at, schema_name, table_name, event_type,
         CAST(generate_subscripts(rows, 1) - 1 AS INTEGER) AS row_index, unnest(rows) AS r
  FROM entries
)
SELECT entry_id, row_index, executed_at, schema_name, table_name, event_type,
       map_from_entries(list_transform(coalesce(r.before, []), lambda c: {'key': c.name, 'value': CASE WHEN c.is_null THEN NULL ELSE c.value END})) AS before,
       map_from_entries(list_transform(coalesce(r.after, []), lambda c: {'key': c.name, 'value': CASE WHEN c.is_null THEN NULL ELSE c.value END})) AS after,
       list_sort(list_transform(list_filter(coalesce(r.after, []), lambda c: c.updated), lambda c: c.name)) AS changed
FROM images
