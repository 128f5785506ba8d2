SELECT * EXCLUDE (y_63, date_1, date_63) FROM {{labelled_features}} WHERE y_day1 IS NOT NULL
