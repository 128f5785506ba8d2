-- The daily table with all loadable fetched rows appended; landing_seq is null for a stored row.
SELECT * FROM {{loadable_daily}} UNION ALL BY NAME SELECT * FROM raw_daily_prices
