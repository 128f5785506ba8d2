-- The errors of every model version over all its judged log rows.
SELECT version_id, errors.*
FROM (SELECT version_id, {{error_values}} AS errors FROM prediction_log WHERE pred - actual IS NOT NULL GROUP BY 1)
