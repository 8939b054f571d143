SELECT * EXCLUDE (input_props), count(*) AS copies FROM activities GROUP BY ALL
