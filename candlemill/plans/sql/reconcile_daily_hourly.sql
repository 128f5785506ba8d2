WITH rolled AS {{hourly_to_daily_ohlcv}},
spans AS (SELECT ticker, min(date) AS first_day, max(date) AS last_day FROM rolled GROUP BY ticker),
daily AS (SELECT * FROM raw_daily_prices JOIN spans USING (ticker) WHERE date BETWEEN first_day AND last_day)
SELECT coalesce(rolled.ticker, daily.ticker) AS ticker,
       count(*) FILTER (rolled.date = daily.date) AS days_both,
       count(*) FILTER (daily.date IS NULL) AS days_hourly_only,
       count(*) FILTER (rolled.date IS NULL) AS days_daily_only,
       count(*) FILTER (daily.volume < rolled.volume) AS days_short_volume,
       max(abs(daily.close / nullif(rolled.close, 0) - 1)) AS max_close_gap
FROM rolled FULL JOIN daily ON rolled.ticker = daily.ticker AND rolled.date = daily.date
GROUP BY 1
