WITH bar_keys AS (
    SELECT ticker, ts, "interval", count(*) FILTER (is_old) AS n_before, count(*) AS n_after
    FROM (
        SELECT ticker, ts, "interval", true AS is_old FROM raw_hourly_prices
        UNION ALL
        SELECT ticker, ts, "interval", false FROM {{loadable_hourly}}
    )
    GROUP BY ALL
)
SELECT ticker, sum(n_before)::BIGINT AS rows_before, sum(n_after - n_before)::BIGINT AS rows_appended,
       sum(n_after)::BIGINT AS rows_after, count(*) FILTER (n_before > 1) AS repeated_keys_before,
       count(*) FILTER (n_after > 1) AS repeated_keys_after
FROM bar_keys
GROUP BY ticker
