SELECT * EXCLUDE ("return", y_day1, y_63, date_1, date_63) FROM {{labelled_features}} WHERE date_1 IS NULL
