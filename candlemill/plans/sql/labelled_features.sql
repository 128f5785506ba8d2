-- Every feature row with its return lags, both targets and the dates on which those become known.
SELECT ticker, date, close, "return",
       lead(close, 1) OVER by_date / nullif(close, 0) - 1 AS y_day1,
       lead(close, 63) OVER by_date / nullif(close, 0) - 1 AS y_63,
       lead(date, 1) OVER by_date AS date_1,
       lead(date, 63) OVER by_date AS date_63,
       lag("return", 1) OVER by_date AS return_lag1,
       lag("return", 2) OVER by_date AS return_lag2,
       lag("return", 3) OVER by_date AS return_lag3,
       lag("return", 4) OVER by_date AS return_lag4,
       lag("return", 5) OVER by_date AS return_lag5,
       sma_7, sma_21, mom_7, vol_14, volume
FROM {{features_daily}}
WINDOW by_date AS (PARTITION BY ticker ORDER BY date)
