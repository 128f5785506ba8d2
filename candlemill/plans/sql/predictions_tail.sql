SELECT ticker, horizon, date, (row_number() OVER (PARTITION BY ticker, horizon ORDER BY date DESC))::INT AS recency,
       pred, actual
FROM {{current_forecasts}}
QUALIFY recency <= 200
