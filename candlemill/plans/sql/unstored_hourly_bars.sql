-- The first fetched row of every intraday key that is not stored, of any date.
SELECT *
FROM {{loadable_hourly}} ANTI JOIN raw_hourly_prices USING (ticker, ts, "interval")
QUALIFY row_number() OVER (PARTITION BY ticker, ts, "interval" ORDER BY landing_seq) = 1
