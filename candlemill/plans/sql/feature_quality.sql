SELECT ticker, count(date) AS total_rows,
       count("return" + log_return + sma_7 + sma_21 + mom_7 + vol_14) AS complete_rows,
       100 * complete_rows / nullif(total_rows, 0) AS completeness_pct,
       max(date) AS latest_date,
       (DATE '2026-03-20' - latest_date)::INT AS days_since_update,
       coalesce(0.7 * completeness_pct + if(days_since_update <= 1, 30, greatest(0, 30 - 5 * days_since_update)), 0)
           AS quality_score
FROM (SELECT DISTINCT ticker FROM raw_daily_prices) LEFT JOIN {{features_daily}} USING (ticker)
GROUP BY ticker
