WITH bars AS (SELECT *, ticker AS series, date AS position FROM {{clean_daily}})
SELECT * FROM {{rolling_features}}
