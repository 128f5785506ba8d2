SELECT ticker, date, bar.*
FROM (SELECT ticker, ts::DATE AS date, {{day_values}} AS bar FROM {{first_hourly_rows}} GROUP BY 1, 2)
