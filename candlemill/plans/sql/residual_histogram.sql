WITH judged AS (SELECT * FROM {{current_forecasts}} WHERE residual IS NOT NULL),
extents AS (SELECT ticker, horizon, min(residual) AS lo, max(residual) AS hi FROM judged GROUP BY 1, 2),
bins AS (SELECT *, unnest(range(if(lo = hi, 1, 40)))::INT AS bin FROM extents),
placed AS (
    SELECT ticker, horizon, residual, if(lo = hi, 0, least(floor(40 * (residual - lo) / (hi - lo)), 39))::INT AS bin
    FROM judged JOIN extents USING (ticker, horizon)
)
SELECT ticker, horizon, bin, lo + bin * (hi - lo) / 40 AS bin_low, lo + (bin + 1) * (hi - lo) / 40 AS bin_high,
       count(residual) AS n_rows
FROM bins LEFT JOIN placed USING (ticker, horizon, bin)
GROUP BY ticker, horizon, bin, lo, hi
