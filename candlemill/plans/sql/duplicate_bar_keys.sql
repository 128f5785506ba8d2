SELECT ticker, ts, "interval", count(*) AS n_rows,
       count(DISTINCT (open, high, low, close, adj_close, volume)) AS n_versions,
       min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq,
       first(close ORDER BY ingest_seq) AS first_close, last(close ORDER BY ingest_seq) AS last_close
FROM raw_hourly_prices
GROUP BY 1, 2, 3
HAVING count(*) > 1
