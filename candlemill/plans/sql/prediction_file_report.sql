WITH newest AS (
    SELECT file_id FROM prediction_files
    WHERE list_has_all(
        [trim(name) FOR name IN string_split(regexp_split_to_array(body, '\r?\n')[1], ',')], ['date', 'pred', 'actual']
    )
    QUALIFY row_number() OVER (PARTITION BY ticker, horizon ORDER BY written_at DESC, file_id DESC) = 1
), forecasts AS (
    SELECT * FROM {{read_prediction_files}} SEMI JOIN newest USING (file_id)
    WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_id, date ORDER BY line_no DESC) = 1
), judged AS (
    SELECT ticker, horizon, pred, actual, if(horizon = 'short', coalesce(return_lag1, 0), 0) AS baseline
    FROM forecasts LEFT JOIN {{dataset_short}} USING (ticker, date)
    WHERE pred - actual IS NOT NULL
)
SELECT * FROM {{model_and_baseline_errors}}
