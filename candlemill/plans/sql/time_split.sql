WITH labelled AS (
    SELECT 'short' AS horizon, * RENAME (y_day1 AS target) FROM {{dataset_short}}
    UNION ALL
    SELECT 'long', * FROM {{dataset_long}}
)
SELECT horizon, ticker, date, row_number() OVER (PARTITION BY horizon, ticker ORDER BY date) AS row_no,
       if(row_no <= floor(0.8 * count(*) OVER (PARTITION BY horizon, ticker)), 'train', 'test') AS split,
       return_lag1, return_lag2, return_lag3, return_lag4, return_lag5, sma_7, sma_21, mom_7, vol_14, volume, target
FROM labelled
WHERE {{has_all_inputs}}
