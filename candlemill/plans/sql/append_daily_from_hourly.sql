SELECT * EXCLUDE (n_bars)
FROM {{stream_daily_ohlcv}} AS rolled
WHERE NOT EXISTS (FROM raw_daily_prices AS daily WHERE daily.ticker = rolled.ticker AND daily.date >= rolled.date)
