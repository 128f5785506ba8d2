WITH changes AS (
    SELECT rolled.* EXCLUDE (n_bars), CASE WHEN daily.date IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM {{hourly_to_daily_ohlcv}} AS rolled
    LEFT JOIN raw_daily_prices AS daily ON rolled.ticker = daily.ticker AND rolled.date = daily.date
    WHERE daily.date IS NULL OR daily.volume < rolled.volume
)
SELECT * FROM changes
UNION ALL BY NAME
SELECT *, 'kept' AS action FROM raw_daily_prices ANTI JOIN changes USING (ticker, date)
