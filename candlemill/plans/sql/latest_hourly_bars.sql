SELECT ticker, (row_number() OVER (PARTITION BY ticker ORDER BY ts DESC, ingest_seq DESC))::INT AS recency,
       ts, "interval", open, high, low, close, volume
FROM raw_hourly_prices
QUALIFY recency <= 10
