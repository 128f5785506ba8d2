SELECT * FROM {{unstored_hourly_bars}} WHERE ts::DATE BETWEEN DATE '2024-07-28' AND DATE '2026-03-20'
