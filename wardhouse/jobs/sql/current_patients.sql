SELECT * FROM silver_patient_history WHERE __END_AT IS NULL
