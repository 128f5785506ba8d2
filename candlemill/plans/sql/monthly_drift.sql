WITH scored AS (
    SELECT ticker, horizon, month, errors.*,
           CASE WHEN errors.r2 IS NOT NULL THEN greatest(0, least(100, 50 * (errors.r2 + 1))) END AS performance_score
    FROM (
        SELECT ticker, horizon, date_trunc('month', date)::DATE AS month, {{error_values}} AS errors
        FROM {{current_forecasts}} WHERE residual IS NOT NULL GROUP BY 1, 2, 3
    )
)
SELECT scored.*, previous_score
FROM scored
LEFT JOIN (
    SELECT ticker, horizon, (month + INTERVAL 1 MONTH)::DATE AS month, performance_score AS previous_score FROM scored
) USING (ticker, horizon, month)
