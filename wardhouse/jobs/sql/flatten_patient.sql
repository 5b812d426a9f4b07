SELECT * FROM patient_deliveries WHERE patient_id IS NOT NULL
