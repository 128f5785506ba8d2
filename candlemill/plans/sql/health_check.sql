SELECT ticker, TIMESTAMP '2026-03-20 22:00:00' AS checked_at,
       short_trained_at IS NOT NULL AND NOT stale AS models_available, feature_age > 1 AS features_stale,
       quality_score AS data_quality_score, performance_score,
       stale::INT + features_stale::INT + (quality_score < 50)::INT AS warning_alerts,
       (performance_score < 20)::INT AS critical_alerts
FROM {{health_facts}}
