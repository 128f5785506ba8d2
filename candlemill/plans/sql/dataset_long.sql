SELECT * EXCLUDE (y_day1, date_1, date_63) FROM {{labelled_features}} WHERE y_63 IS NOT NULL
