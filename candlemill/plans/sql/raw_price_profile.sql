WITH bars AS (
    SELECT 'daily' AS grain, *, date::TIMESTAMP AS ts FROM raw_daily_prices
    UNION ALL BY NAME
    SELECT 'hourly' AS grain, * FROM raw_hourly_prices
)
SELECT grain, ticker, n_rows, profile.*
FROM (SELECT grain, ticker, count(*) AS n_rows, {{profile_values}} AS profile FROM bars GROUP BY 1, 2)
