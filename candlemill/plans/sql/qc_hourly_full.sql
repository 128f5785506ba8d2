SELECT ticker, name, level, sum(value)::BIGINT AS value FROM {{hourly_check_counts}} GROUP BY 1, 2, 3
