SELECT * FROM condition_deliveries WHERE condition_id IS NOT NULL
