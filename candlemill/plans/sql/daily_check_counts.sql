-- What each daily check finds at each key.
WITH bar_keys AS (
    SELECT ticker, date, count(*) AS n, count(*) FILTER (open IS NULL OR close IS NULL) AS n_null
    FROM {{stored_and_fetched_daily}} GROUP BY ALL
)
SELECT ticker, date, 'daily_duplicate_dates' AS name, 'error' AS level, (n > 1)::INT AS value FROM bar_keys
UNION ALL
SELECT ticker, date, 'daily_missing_prices', 'error', n_null FROM bar_keys
