SELECT version_id, ticker, horizon, version_tag, n_rows, mae, rmse, r2, coalesce(r2 < -0.6, false) AS degraded
FROM model_versions JOIN {{version_errors}} USING (version_id)
