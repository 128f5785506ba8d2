SELECT ingest_seq, ts, "interval", open, high, low, close, adj_close, volume
FROM raw_hourly_prices
WHERE ticker = 'ZYQX.RQ'
ORDER BY ts, ingest_seq
