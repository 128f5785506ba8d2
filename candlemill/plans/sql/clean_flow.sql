WITH bars AS (
    SELECT 'daily' AS grain, *, date::TIMESTAMP AS ts FROM {{clean_daily}}
    UNION ALL BY NAME
    SELECT 'hourly' AS grain, * FROM {{clean_hourly}}
)
SELECT grain, ticker, raw_rows, clean_rows, profile.*
FROM (
    SELECT grain, ticker, n_rows AS raw_rows, count(ts) AS clean_rows, {{profile_values}} AS profile
    FROM {{raw_price_profile}} LEFT JOIN bars USING (grain, ticker)
    GROUP BY 1, 2, 3
)
