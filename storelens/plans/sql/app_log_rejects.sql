-- app_log_rejects: the exact result of the Spark query with its default parameters.
WITH parsed AS (
  SELECT log_id, received_at, body, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM app_logs
),
tagged AS (
  SELECT log_id, received_at, body,
         CASE
           WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_json'
           WHEN json_extract_string(j, '$.type') IN ('startup', 'event')
                AND NOT coalesce(json_type(j, '$.mid') = 'VARCHAR' AND length(json_extract_string(j, '$.mid')) > 0, false)
             THEN 'missing_mid'
         END AS reason
  FROM parsed
)
SELECT DISTINCT ON (log_id) log_id, received_at, reason, body AS raw FROM tagged WHERE reason IS NOT NULL
