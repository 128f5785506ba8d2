SELECT * FROM {{metric_points}} WHERE ts > TIMESTAMP '2026-03-13 22:00:00'
