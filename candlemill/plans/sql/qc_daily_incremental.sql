SELECT ticker, name, level, sum(if(date >= DATE '2026-03-19', value, 0))::BIGINT AS value
FROM {{daily_check_counts}}
GROUP BY 1, 2, 3
