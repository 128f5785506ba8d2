SELECT ticker, ts::DATE AS date, count(*) AS n_rows,
       count(DISTINCT (ts, "interval")) FILTER (copies > 1) AS duplicate_keys,
       count(*) FILTER (open IS NULL OR close IS NULL) AS null_prices,
       count(*) FILTER (ts > TIMESTAMP '2026-03-20 22:05:00') AS future_timestamps
FROM (SELECT *, count(*) OVER (PARTITION BY ticker, ts, "interval") AS copies FROM raw_hourly_prices)
GROUP BY 1, 2
