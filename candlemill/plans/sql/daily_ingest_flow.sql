WITH enlarged AS (
    SELECT ticker, ts, "interval", open, close, false AS is_new FROM raw_hourly_prices
    UNION ALL
    SELECT ticker, ts, "interval", open, close, true FROM {{unstored_hourly_bars}} WHERE ts::DATE = DATE '2026-03-20'
), marked AS (
    SELECT *, ts::DATE >= DATE '2026-03-19' AS checked, count(*) OVER (PARTITION BY ticker, ts, "interval") AS copies
    FROM enlarged LEFT JOIN (SELECT ticker, max(date) AS last_date FROM raw_daily_prices GROUP BY 1) USING (ticker)
)
SELECT ticker, count(*) FILTER (is_new) AS hourly_added,
       count(DISTINCT ts::DATE) FILTER (last_date IS NULL OR ts::DATE > last_date) AS daily_added,
       count(DISTINCT (ts, "interval")) FILTER (checked AND copies > 1) AS duplicate_keys,
       count(*) FILTER (checked AND (open IS NULL OR close IS NULL)) AS null_prices,
       count(*) FILTER (checked AND ts > TIMESTAMP '2026-03-20 22:05:00') AS future_timestamps
FROM marked
GROUP BY ticker
