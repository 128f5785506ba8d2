-- The row logged last for every ticker, horizon and date.
SELECT ticker, horizon, date, pred, actual, pred - actual AS residual
FROM prediction_log
QUALIFY row_number() OVER (PARTITION BY ticker, horizon, date ORDER BY log_seq DESC) = 1
