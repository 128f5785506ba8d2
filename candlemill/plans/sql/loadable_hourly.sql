-- Fetched intraday rows with a ticker and a readable time, repeats included.
SELECT ticker, instant AS ts, "interval", open, high, low, close, adj_close, volume, landing_seq
FROM {{typed_landed_rows}}
WHERE grain = 'hourly' AND ticker <> '' AND instant IS NOT NULL
