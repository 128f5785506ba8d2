SELECT stage, date_trunc('month', ts)::DATE AS month, count(*) AS n_runs,
       count(*) FILTER (status = 'failed') AS n_failed,
       avg(duration_seconds) AS mean_seconds, max(duration_seconds) AS max_seconds,
       sum(rows_processed) FILTER (measured) / nullif(sum(duration_seconds) FILTER (measured), 0) AS rows_per_second
FROM (
    SELECT *, status = 'success' AND rows_processed + duration_seconds IS NOT NULL AS measured FROM {{run_stage_ledger}}
)
GROUP BY 1, 2
