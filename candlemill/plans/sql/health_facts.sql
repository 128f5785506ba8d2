-- The figures that the health rules test, for every ticker with prices, models or forecasts.
SELECT ticker, short_trained_at, age_days, coalesce(stale, false) AS stale,
       coalesce(days_since_update, 999) AS feature_age, coalesce(quality_score, 0) AS quality_score,
       coalesce(performance_score, 0) AS performance_score
FROM {{model_staleness}} FULL JOIN {{feature_quality}} USING (ticker) FULL JOIN {{drift_score}} USING (ticker)
