SELECT * EXCLUDE (n_bars) FROM {{stream_daily_ohlcv}} ANTI JOIN raw_daily_prices USING (ticker, date)
