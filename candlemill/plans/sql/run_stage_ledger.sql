WITH entries AS (
    SELECT ticker, run_id, generate_subscripts(items, 1)::INT AS stage_no, unnest(items) AS entry
    FROM (SELECT *, json_extract(stages, '$[*]') AS items FROM {{intact_run_documents}})
)
SELECT ticker, run_id, stage_no, try_cast(entry ->> 'timestamp' AS TIMESTAMP) AS ts,
       entry ->> 'stage' AS stage, entry ->> 'status' AS status,
       try_cast(entry ->> 'rows_processed' AS BIGINT) AS rows_processed,
       try_cast(entry ->> 'duration_seconds' AS DOUBLE) AS duration_seconds,
       entry ->> 'error_message' AS error_message
FROM entries
