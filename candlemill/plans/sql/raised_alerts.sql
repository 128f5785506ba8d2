-- The health alerts, without the wording of their messages.
WITH facts AS {{health_facts}}
SELECT ticker, 'stale_model' AS rule, 'warning' AS severity, age_days::DOUBLE AS value FROM facts WHERE stale
UNION ALL
SELECT ticker, 'stale_features', 'warning', feature_age FROM facts WHERE feature_age > 1
UNION ALL
SELECT ticker, 'low_quality', 'warning', quality_score FROM facts WHERE quality_score < 50
UNION ALL
SELECT ticker, 'degraded_model', 'critical', performance_score FROM facts WHERE performance_score < 20
