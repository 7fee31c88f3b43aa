-- order_status_transitions: the exact result of the Spark query with its default parameters.
WITH entries AS (
  SELECT DISTINCT ON (entry_id) entry_id, rows
  FROM binlog_entries
  WHERE entry_type = 'ROWDATA' AND schema_name = 'shop' AND table_name = 'order_info' AND event_type = 'UPDATE'
),
images AS (SELECT unnest(rows) AS r FROM entries),
pairs AS (
  SELECT list_filter(r.before, lambda c: c.name = 'order_status')[1] AS b,
         list_filter(r.after, lambda c: c.name = 'order_status')[1] AS a,
         list_filter(r.after, lambda c: c.name = 'id')[1] AS i
  FROM images
),
vals AS (
  SELECT CASE WHEN NOT b.is_null THEN b.value END AS from_status,
         CASE WHEN NOT a.is_null THEN a.value END AS to_status,
         CASE WHEN NOT i.is_null THEN i.value END AS id
  FROM pairs
)
SELECT from_status, to_status, count(*) AS changes, count(DISTINCT id) AS orders
FROM vals WHERE from_status IS DISTINCT FROM to_status
GROUP BY from_status, to_status
