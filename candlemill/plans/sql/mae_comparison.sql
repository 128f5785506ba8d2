WITH judged AS (
    SELECT *, avg(abs(residual)) OVER own < avg(abs(baseline - actual)) OVER own AS model_better
    FROM {{prediction_baseline_series}}
    WHERE residual IS NOT NULL
    WINDOW own AS (PARTITION BY ticker, horizon)
)
SELECT horizon, count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers, avg(abs(residual)) AS model_mae,
       avg(abs(baseline - actual)) AS baseline_mae, count(DISTINCT ticker) FILTER (model_better) AS tickers_model_better
FROM judged
GROUP BY horizon
