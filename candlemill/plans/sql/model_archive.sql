SELECT version_tag, count(*) AS n_models, min(trained_at) AS first_trained_at, max(trained_at) AS last_trained_at,
       count(DISTINCT ticker) AS n_tickers,
       coalesce(len(list_intersect(list(ticker) FILTER (horizon = 'short'), list(ticker) FILTER (horizon = 'long'))), 0)
           AS complete_tickers
FROM model_versions
WHERE version_tag IS NOT NULL
GROUP BY version_tag
