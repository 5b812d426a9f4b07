SELECT * FROM observation_deliveries WHERE observation_id IS NOT NULL
