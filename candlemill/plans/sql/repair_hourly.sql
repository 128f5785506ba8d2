SELECT ticker, ts, "interval", open, high, low, close, adj_close, volume, ingest_seq
FROM raw_hourly_prices
WHERE open + high + low + close + adj_close + volume IS NOT NULL
   OR ticker NOT IN (SELECT ticker FROM raw_hourly_prices WHERE open IS NULL OR close IS NULL)
QUALIFY row_number() OVER (PARTITION BY ticker, ts, "interval" ORDER BY ingest_seq DESC) = 1
