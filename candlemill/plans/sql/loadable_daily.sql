-- Fetched daily rows with a ticker and a readable date, repeats included.
SELECT ticker, written_date AS date, open, high, low, close, adj_close, volume, landing_seq
FROM {{typed_landed_rows}}
WHERE grain = 'daily' AND ticker <> '' AND written_date IS NOT NULL
