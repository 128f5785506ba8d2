WITH forecasts AS (SELECT *, if(horizon = 'short', return_lag1, 0) AS pred, target AS actual FROM {{time_split}})
SELECT ticker, horizon, split, errors.*
FROM (SELECT ticker, horizon, split, {{error_values}} AS errors FROM forecasts GROUP BY 1, 2, 3)
