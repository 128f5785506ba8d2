-- Every fetched row of both grains with typed values, its UTC instant and its date as written.
WITH landed AS (
    SELECT 'hourly' AS grain, landing_seq, ticker, "interval", ts_text AS time_text,
           open, high, low, close, adj_close, volume
    FROM landed_hourly_bars
    UNION ALL
    SELECT 'daily', landing_seq, ticker, '1d', date_text, open, high, low, close, adj_close, volume
    FROM landed_daily_bars
)
SELECT grain, landing_seq, ticker, "interval",
       {{utc_instant}} AS instant,
       CASE WHEN instant IS NOT NULL THEN try_cast(time_text[1:10] AS DATE) END AS written_date,
       CASE WHEN isfinite(open) THEN open END AS open,
       CASE WHEN isfinite(high) THEN high END AS high,
       CASE WHEN isfinite(low) THEN low END AS low,
       CASE WHEN isfinite(close) THEN close END AS close,
       CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close,
       try_cast(trunc(volume) AS BIGINT) AS volume
FROM landed
