SELECT ticker, date, close,
       lead(close, 21) OVER by_date / nullif(close, 0) - 1 AS y_21,
       lag("return", 1) OVER by_date AS return_lag1,
       lag("return", 10) OVER by_date AS return_lag10,
       avg(close) OVER (by_date ROWS 49 PRECEDING) AS sma_50,
       avg(close) OVER (by_date ROWS 199 PRECEDING) AS sma_200,
       close / nullif(lag(close, 21) OVER by_date, 0) - 1 AS mom_21,
       CASE WHEN count(log_return) OVER (by_date ROWS 29 PRECEDING) >= 15
            THEN stddev_pop(log_return) OVER (by_date ROWS 29 PRECEDING) END AS vol_30
FROM {{features_daily}}
WINDOW by_date AS (PARTITION BY ticker ORDER BY date)
QUALIFY y_21 IS NOT NULL
