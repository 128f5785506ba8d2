WITH pairs AS (
    SELECT version_id, ticker, horizon,
           lag(version_id) OVER (PARTITION BY ticker, horizon ORDER BY trained_at, version_id) AS previous_id
    FROM model_versions
    QUALIFY previous_id IS NOT NULL
), forecasts AS (
    SELECT version_id, date, pred, actual FROM prediction_log
    QUALIFY row_number() OVER (PARTITION BY version_id, date ORDER BY log_seq DESC) = 1
), shared AS (
    SELECT pairs.version_id, newer.pred, older.pred AS previous_pred, newer.actual
    FROM pairs
    JOIN forecasts AS newer ON newer.version_id = pairs.version_id
    JOIN forecasts AS older ON older.version_id = previous_id AND older.date = newer.date
    WHERE newer.pred + older.pred + newer.actual IS NOT NULL
), own AS (
    SELECT version_id, {{error_values}} AS errors,
           count(*) FILTER (abs(pred - actual) < abs(previous_pred - actual)) AS wins
    FROM shared GROUP BY 1
), earlier AS (
    SELECT version_id, {{error_values}} AS previous
    FROM (SELECT version_id, previous_pred AS pred, actual FROM shared) GROUP BY 1
)
SELECT pairs.*, coalesce(errors.n_rows, 0) AS shared_days, coalesce(wins, 0) AS days_better,
       errors.mae AS mae, errors.rmse AS rmse, errors.r2 AS r2,
       previous.mae AS previous_mae, previous.rmse AS previous_rmse, previous.r2 AS previous_r2,
       if(r2 IS NULL, NULL, mae <= 0.99 * previous_mae AND r2 >= previous_r2 + 0.05) AS improved
FROM pairs LEFT JOIN own USING (version_id) LEFT JOIN earlier USING (version_id)
