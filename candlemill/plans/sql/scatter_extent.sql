SELECT ticker, horizon, least(min(pred), min(actual)) AS axis_min, greatest(max(pred), max(actual)) AS axis_max,
       count(residual) AS n_points, avg(abs(residual)) AS mae
FROM {{current_forecasts}}
GROUP BY 1, 2
