WITH matrix AS (
    SELECT * REPLACE (volume::DOUBLE AS volume) FROM {{time_split}}
    WHERE horizon = 'short'
    QUALIFY count(*) OVER (PARTITION BY ticker) >= 50
), inputs AS (
    FROM matrix UNPIVOT (value FOR feature IN (
        return_lag1, return_lag2, return_lag3, return_lag4, return_lag5, sma_7, sma_21, mom_7, vol_14, volume
    ))
), learned AS (
    SELECT ticker, feature, avg(value) AS train_mean, stddev_pop(value) AS spread, min(value) AS lo, max(value) AS hi
    FROM inputs WHERE split = 'train' GROUP BY 1, 2
)
SELECT ticker, feature, train_mean, avg(value) AS test_mean,
       CASE WHEN lo < hi THEN (test_mean - train_mean) / spread END AS shift,
       avg((value < lo OR value > hi)::INT) AS outside_share
FROM inputs JOIN learned USING (ticker, feature)
WHERE split = 'test'
GROUP BY ticker, feature, train_mean, spread, lo, hi
