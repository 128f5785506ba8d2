WITH fits AS (
    SELECT ticker, {{error_values}} AS errors
    FROM {{current_forecasts}} WHERE horizon = 'short' AND residual IS NOT NULL GROUP BY ticker
)
SELECT ticker, coalesce(errors.n_rows, 0) AS n_rows, errors.r2 AS r2,
       if(r2 IS NULL, 0, greatest(0, least(100, 50 * (r2 + 1)))) AS performance_score,
       CASE WHEN r2 > 0.3 THEN 'excellent' WHEN r2 > 0 THEN 'good' WHEN r2 <= 0 THEN 'poor' END AS performance_level
FROM (SELECT DISTINCT ticker FROM prediction_log) LEFT JOIN fits USING (ticker)
