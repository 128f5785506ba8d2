SELECT ticker,
       max(date) FILTER (horizon = 'short') AS short_date,
       last(pred ORDER BY date) FILTER (horizon = 'short') AS short_pred,
       count(*) FILTER (horizon = 'short') AS short_rows,
       max(date) FILTER (horizon = 'long') AS long_date,
       last(pred ORDER BY date) FILTER (horizon = 'long') AS long_pred,
       count(*) FILTER (horizon = 'long') AS long_rows,
       any_value(r2) AS short_r2
FROM {{current_forecasts}} JOIN {{drift_score}} USING (ticker)
GROUP BY ticker
