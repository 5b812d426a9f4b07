-- What the bronze rows of the four resources have in common.
SELECT 'Patient' AS resource_type, patient_id AS id, updated_at, extraction_timestamp, _rescued_data
FROM patient_deliveries
UNION ALL
SELECT 'Encounter', encounter_id, updated_at, extraction_timestamp, _rescued_data
FROM encounter_deliveries
UNION ALL
SELECT 'Condition', condition_id, updated_at, extraction_timestamp, _rescued_data
FROM condition_deliveries
UNION ALL
SELECT 'Observation', observation_id, updated_at, extraction_timestamp, _rescued_data
FROM observation_deliveries
