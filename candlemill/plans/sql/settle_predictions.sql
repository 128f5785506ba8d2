SELECT ticker, horizon, date,
       CASE WHEN close IS NULL THEN 'no_bar' WHEN if(horizon = 'short', date_1, date_63) IS NULL THEN 'pending'
            ELSE 'settled' END AS status,
       if(horizon = 'short', date_1, date_63) AS target_date, pred,
       if(horizon = 'short', y_day1, y_63) AS realized, pred - realized AS residual
FROM {{current_forecasts}} LEFT JOIN {{labelled_features}} USING (ticker, date)
