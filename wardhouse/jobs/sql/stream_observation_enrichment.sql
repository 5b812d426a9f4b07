SELECT results.*, gender, birth_date
FROM (SELECT DISTINCT observation_id, updated_at, string_split(patient_reference, '/')[2] AS patient_id,
             observation_name, effective_timestamp, status, value_numeric, value_text, value_boolean
      FROM observation_deliveries
      WHERE observation_id IS NOT NULL AND updated_at IS NOT NULL) results
LEFT JOIN current_patients USING (patient_id)
