-- Per ticker and horizon, the errors of pred and of baseline in a relation named judged.
WITH models AS (SELECT ticker, horizon, {{error_values}} AS model FROM judged GROUP BY 1, 2),
baselines AS (
    SELECT ticker, horizon, {{error_values}} AS naive
    FROM (SELECT ticker, horizon, baseline AS pred, actual FROM judged) GROUP BY 1, 2
)
SELECT ticker, horizon, model.n_rows AS n_rows, model.mae AS model_mae, model.rmse AS model_rmse, model.r2 AS model_r2,
       naive.mae AS baseline_mae, naive.rmse AS baseline_rmse, naive.r2 AS baseline_r2
FROM models JOIN baselines USING (ticker, horizon)
