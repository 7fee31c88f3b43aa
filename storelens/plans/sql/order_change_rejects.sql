-- order_change_rejects: the exact result of the Spark query with its default parameters.
WITH entries AS (
  SELECT DISTINCT ON (entry_id) entry_id, rows FROM binlog_entries
  WHERE entry_type = 'ROWDATA' AND schema_name = 'shop' AND table_name = 'order_info' AND event_type = 'INSERT'
),
images AS (SELECT entry_id, unnest(rows).after AS img FROM entries),
vals AS (
  SELECT entry_id,
         map_from_entries(list_transform(img, lambda c: {'key': c.name, 'value': CASE WHEN c.is_null THEN NULL ELSE c.value END})) AS m
  FROM images
),
checked AS (
  SELECT entry_id, m, m['id'] AS id,
         CASE
           WHEN m['id'] IS NULL THEN 'missing_id'
           WHEN TRY_CAST(m['total_amount'] AS DECIMAL(18,2)) IS NULL THEN 'bad_amount'
           WHEN NOT coalesce(regexp_full_match(m['create_time'], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'), false)
                OR TRY_CAST(m['create_time'] AS TIMESTAMP) IS NULL THEN 'bad_time'
         END AS reason
  FROM vals
)
SELECT entry_id, id, reason, CAST(to_json(m) AS VARCHAR) AS raw FROM checked WHERE reason IS NOT NULL
