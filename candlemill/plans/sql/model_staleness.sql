SELECT ticker,
       max(trained_at) FILTER (horizon = 'short') AS short_trained_at,
       max(trained_at) FILTER (horizon = 'long') AS long_trained_at,
       short_trained_at IS NOT NULL AND long_trained_at IS NOT NULL AS models_found,
       CASE WHEN models_found THEN floor(epoch(TIMESTAMP '2026-03-20 22:00:00' - short_trained_at) / 86400)::INT END
           AS age_days,
       coalesce(age_days > 7, false) AS stale
FROM (SELECT * FROM model_versions UNION ALL BY NAME SELECT ticker FROM raw_daily_prices)
GROUP BY ticker
