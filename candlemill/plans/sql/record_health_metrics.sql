WITH points AS (
    SELECT [0, line_seq] AS place, ticker, name, ts, value, tags FROM {{metric_points}}
    UNION ALL
    SELECT [1, 0], ticker, 'quality_score', TIMESTAMP '2026-03-20 22:00:00', quality_score, MAP {'layer': 'features'}
    FROM {{feature_quality}}
    UNION ALL
    SELECT [1, 0], ticker, 'test_r2', TIMESTAMP '2026-03-20 22:00:00', r2, MAP {'horizon': 'short'}
    FROM {{drift_score}} WHERE r2 IS NOT NULL
)
SELECT ticker, name, count(*) AS n_points, count(*) FILTER (ts > TIMESTAMP '2026-03-13 22:00:00') AS history_points,
       arg_max(ts, place) AS latest_ts, arg_max(tags, place) AS latest_tags, arg_max(value, place) AS latest_value,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       if(latest_value > arg_min(value, place), 'up', 'down') AS trend
FROM points
WHERE ts > TIMESTAMP '2026-02-18 22:00:00'
GROUP BY ticker, name
