SELECT * FROM {{latest_features}}
