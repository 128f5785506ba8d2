WITH bars AS (SELECT *, ticker AS series, date AS position FROM {{backfill_daily}} WHERE close IS NOT NULL)
SELECT ticker, date, if(inserted, 'inserted', 'updated') AS action,
       close, "return", log_return, sma_7, sma_21, mom_7, vol_14
FROM {{rolling_features}}
QUALIFY bool_or(inserted) OVER (PARTITION BY ticker ORDER BY date ROWS 20 PRECEDING)
