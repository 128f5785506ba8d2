WITH bars AS (
    SELECT * REPLACE (coalesce(adj_close, close) AS adj_close) FROM {{first_hourly_rows}} WHERE close IS NOT NULL
)
SELECT ticker, date, bar.*
FROM (SELECT ticker, ts::DATE AS date, {{day_values}} AS bar FROM bars GROUP BY 1, 2)
