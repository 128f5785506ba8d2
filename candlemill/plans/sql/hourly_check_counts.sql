-- What each intraday check finds at each key.
WITH bar_keys AS (
    SELECT ticker, ts, "interval", count(*) AS n, count(*) FILTER (open IS NULL OR close IS NULL) AS n_null
    FROM raw_hourly_prices GROUP BY ALL
)
SELECT ticker, ts::DATE AS date, 'hourly_duplicate_keys' AS name, 'error' AS level, (n > 1)::INT AS value FROM bar_keys
UNION ALL
SELECT ticker, ts::DATE, 'hourly_null_prices', 'error', n_null FROM bar_keys
UNION ALL
SELECT ticker, ts::DATE, 'hourly_future_timestamps', 'warn', if(ts > TIMESTAMP '2026-03-20 22:05:00', n, 0)
FROM bar_keys
