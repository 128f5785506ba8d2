SELECT ticker, horizon, date, pred, actual, residual,
       if(horizon = 'short', coalesce(return_lag1, 0), 0) AS baseline,
       horizon = 'short' AND return_lag1 IS NULL AS baseline_filled
FROM {{current_forecasts}} LEFT JOIN {{dataset_short}} USING (ticker, date)
