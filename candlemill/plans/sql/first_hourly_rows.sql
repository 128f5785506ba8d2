-- The row written first for every intraday key.
SELECT * FROM raw_hourly_prices
QUALIFY row_number() OVER (PARTITION BY ticker, ts, "interval" ORDER BY ingest_seq) = 1
