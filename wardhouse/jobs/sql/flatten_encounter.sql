SELECT * FROM encounter_deliveries WHERE encounter_id IS NOT NULL
