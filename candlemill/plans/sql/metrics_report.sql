SELECT ticker, name, count(*) AS n_points, arg_max(value, line_seq) AS latest_value, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       if(latest_value > arg_min(value, line_seq), 'up', 'down') AS trend
FROM {{metric_points}}
WHERE ts > TIMESTAMP '2026-02-18 22:00:00'
GROUP BY ticker, name
