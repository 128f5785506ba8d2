SELECT ticker, ts, "interval", open, high, low, close, coalesce(adj_close, close) AS adj_close, volume
FROM {{first_hourly_rows}}
WHERE close IS NOT NULL
