SELECT DISTINCT grain, landing_seq, ticker, "interval",
       CASE grain WHEN 'daily' THEN written_date::TIMESTAMP ELSE instant END AS ts,
       open, high, low, close, adj_close, volume,
       CASE WHEN coalesce(ticker, '') = '' THEN 'no_ticker' WHEN instant IS NULL THEN 'bad_time' ELSE 'ok' END AS status
FROM {{typed_landed_rows}}
