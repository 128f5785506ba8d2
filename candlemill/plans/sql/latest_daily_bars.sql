SELECT ticker, date, (row_number() OVER (PARTITION BY ticker ORDER BY date DESC))::INT AS recency,
       open, high, low, close, volume
FROM raw_daily_prices
QUALIFY recency <= 10
