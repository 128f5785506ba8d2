SELECT ticker, date, log_return, vol_14,
       CASE WHEN count(log_return) OVER last_30 >= 15 THEN stddev_pop(log_return) OVER last_30 END AS vol_30
FROM {{features_daily}}
WINDOW last_30 AS (PARTITION BY ticker ORDER BY date ROWS 29 PRECEDING)
