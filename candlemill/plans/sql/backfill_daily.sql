SELECT ticker, date, open, high, low, close, adj_close, volume, false AS inserted
FROM raw_daily_prices
UNION ALL
SELECT ticker, date, open, high, low, close, adj_close, volume, true
FROM {{loadable_daily}} ANTI JOIN raw_daily_prices USING (ticker, date)
WHERE date BETWEEN DATE '2016-03-22' AND DATE '2026-03-20'
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY landing_seq) = 1
