SELECT ticker, date, open, high, low, close, coalesce(adj_close, close) AS adj_close, volume
FROM raw_daily_prices
WHERE close IS NOT NULL
