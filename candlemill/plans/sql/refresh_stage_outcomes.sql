-- The ledger of a refresh run, without the measured durations.
WITH counts AS (
    SELECT ticker, sum(clean_rows)::BIGINT AS n_all, sum(if(grain = 'daily', clean_rows, 0))::BIGINT AS n_daily
    FROM {{clean_flow}} GROUP BY ticker
)
SELECT ticker, 1 AS stage_no, 'data_cleaning' AS stage, 'success' AS status, n_all AS rows_processed,
       NULL::VARCHAR AS error_message
FROM counts
UNION ALL
SELECT ticker, 2, 'feature_engineering', 'failed', 0, 'Insufficient cleaned data: ' || n_daily || ' rows'
FROM counts WHERE n_daily < 100
UNION ALL
SELECT ticker, 2, 'feature_engineering', 'success', n_daily, NULL FROM counts WHERE n_daily >= 100
UNION ALL
SELECT ticker, 3, 'validation', 'success', n_daily, NULL FROM counts WHERE n_daily >= 100
