SELECT ticker, raw_rows, count(date) AS feature_rows, min(date) AS first_date, max(date) AS last_date,
       count(y_day1) AS short_rows, count(y_day1) FILTER ({{has_all_inputs}}) AS short_complete,
       count(y_63) AS long_rows, count(y_63) FILTER ({{has_all_inputs}}) AS long_complete,
       feature_rows >= 100 AS features_ok, long_complete >= 50 AS long_trainable
FROM (SELECT ticker, count(*) AS raw_rows FROM raw_daily_prices GROUP BY ticker)
LEFT JOIN {{labelled_features}} USING (ticker)
GROUP BY ticker, raw_rows
