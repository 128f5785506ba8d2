SELECT ticker, 'daily_high_below_low' AS name, 'error' AS level, count(*) FILTER (high < low) AS value
FROM raw_daily_prices GROUP BY ticker
UNION ALL
SELECT ticker, 'daily_close_too_low', 'error', count(*) FILTER (close <= 0) FROM raw_daily_prices GROUP BY ticker
UNION ALL
SELECT ticker, 'hourly_volume_too_low', 'warn', count(*) FILTER (volume < 0) FROM raw_hourly_prices GROUP BY ticker
UNION ALL
SELECT ticker, 'hourly_close_outside_range', 'info', count(*) FILTER (close > high OR close < low)
FROM raw_hourly_prices GROUP BY ticker
