WITH attempts AS (
    SELECT ticker, "interval", count(*) AS attempted
    FROM {{loadable_hourly}} WHERE ts::DATE = DATE '2026-03-20' GROUP BY ALL
), inserts AS (
    SELECT ticker, "interval", count(*) AS n, max(ts) AS newest_ts
    FROM {{unstored_hourly_bars}} WHERE ts::DATE = DATE '2026-03-20' GROUP BY ALL
)
SELECT ticker, "interval", attempted, coalesce(n, 0) AS inserted, attempted - inserted AS ignored, newest_ts
FROM attempts LEFT JOIN inserts USING (ticker, "interval")
