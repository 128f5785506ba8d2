SELECT ticker, name, count(*) AS n_points, count(*) FILTER (cardinality(tags) > 0) AS tagged_points,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM {{metric_points}}
GROUP BY ticker, name
