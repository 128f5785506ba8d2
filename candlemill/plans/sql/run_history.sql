SELECT ticker, run_id, (row_number() OVER (PARTITION BY ticker ORDER BY run_id DESC))::INT AS recency,
       coalesce(result ->> 'status', 'unknown') AS status,
       coalesce(try_cast(result ->> 'total_duration_seconds' AS DOUBLE), 0) AS duration_seconds,
       coalesce(json_array_length(stages), 0)::INT AS n_stages,
       try_cast(result ->> 'timestamp' AS TIMESTAMP) AS started_at
FROM {{intact_run_documents}}
QUALIFY recency <= 10
