WITH bars AS (
    SELECT ticker, "interval", ts, close, [ticker, "interval"] AS series, ts AS position FROM {{clean_hourly}}
)
SELECT * FROM {{rolling_features}}
