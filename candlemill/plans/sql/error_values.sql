-- An aggregate expression: the errors of pred against actual, as a struct. Neither may be null.
{
    'n_rows': count(*),
    'mae': avg(abs(pred - actual)),
    'rmse': sqrt(avg((pred - actual) ** 2)),
    'r2': CASE WHEN count(DISTINCT actual) > 1 THEN 1 - avg((pred - actual) ** 2) / var_pop(actual) END
}
