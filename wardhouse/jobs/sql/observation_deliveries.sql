-- Every bronze observation row, flattened.
SELECT * EXCLUDE (readings) FROM observation_deliveries_with_readings
