-- The features of a relation named bars, along its columns series and position.
WITH grown AS (
    SELECT *, close / nullif(lag(close) OVER (PARTITION BY series ORDER BY position), 0) AS growth FROM bars
), logged AS (
    SELECT * EXCLUDE (growth), growth - 1 AS "return", ln(CASE WHEN growth > 0 THEN growth END) AS log_return FROM grown
)
SELECT * EXCLUDE (series, position),
       avg(close) OVER (by_time ROWS 6 PRECEDING) AS sma_7,
       avg(close) OVER (by_time ROWS 20 PRECEDING) AS sma_21,
       close / nullif(lag(close, 7) OVER by_time, 0) - 1 AS mom_7,
       CASE WHEN count(log_return) OVER (by_time ROWS 13 PRECEDING) >= 7
            THEN stddev_pop(log_return) OVER (by_time ROWS 13 PRECEDING) END AS vol_14
FROM logged
WINDOW by_time AS (PARTITION BY series ORDER BY position)
