WITH judged AS (SELECT * FROM {{prediction_baseline_series}} WHERE residual IS NOT NULL)
SELECT * FROM {{model_and_baseline_errors}}
