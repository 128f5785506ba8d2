SELECT date, open, high, low, close, adj_close, volume FROM raw_daily_prices WHERE ticker = 'ZYQX.RQ' ORDER BY date
