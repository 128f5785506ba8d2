SELECT ticker, name, ts::DATE AS date, count(*) AS n_points, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, arg_max(value, line_seq) AS latest_value
FROM {{metric_points}}
GROUP BY 1, 2, 3
