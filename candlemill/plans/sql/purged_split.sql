SELECT ticker, date, date_63 AS target_date, y_63,
       CASE WHEN plain.split = 'test' THEN 'test'
            WHEN date_63 >= min(date) FILTER (plain.split = 'test') OVER (PARTITION BY ticker) THEN 'purged'
            ELSE 'train' END AS split
FROM {{time_split}} AS plain JOIN {{labelled_features}} USING (ticker, date)
WHERE horizon = 'long'
