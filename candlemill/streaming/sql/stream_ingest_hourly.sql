SELECT * FROM {{unstored_hourly_bars}}
