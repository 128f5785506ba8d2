WITH stored_keys AS (
    SELECT ticker, '1d' AS "interval", date::TIMESTAMP AS ts FROM raw_daily_prices
    UNION
    SELECT ticker, "interval", ts FROM raw_hourly_prices WHERE "interval" <> '1d'
)
SELECT ticker, "interval", ts, open, high, low, close, adj_close, volume, file_id
FROM {{normalize_quote_files}} ANTI JOIN stored_keys USING (ticker, "interval", ts)
QUALIFY row_number() OVER (PARTITION BY ticker, "interval", ts ORDER BY file_id, line_no) = 1
