WITH bars AS (
    SELECT bars.*, coalesce(time_zone, 'UTC') AS time_zone
    FROM {{first_hourly_rows}} AS bars
    LEFT JOIN markets ON contains(ticker, '.') AND market = string_split(ticker, '.')[-1]
)
SELECT ticker, session_date, time_zone, bar.*
FROM (
    SELECT ticker, timezone(time_zone, timezone('UTC', ts))::DATE AS session_date, time_zone, {{day_values}} AS bar
    FROM bars
    GROUP BY 1, 2, 3
)
