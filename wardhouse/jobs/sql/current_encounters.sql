SELECT *,
       string_split(patient_reference, '/')[2] AS patient_id,
       date_diff('day', admission_time::DATE, discharge_time::DATE)::INTEGER AS length_of_stay_days
FROM silver_encounter_history
WHERE __END_AT IS NULL
