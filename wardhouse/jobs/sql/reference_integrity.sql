WITH links AS (
    SELECT 'Encounter' AS source_type, 'Patient' AS target_type, patient_reference AS reference
    FROM current_encounters
    UNION ALL SELECT 'Condition', 'Patient', patient_reference FROM current_conditions
    UNION ALL SELECT 'Condition', 'Encounter', encounter_reference FROM current_conditions
    UNION ALL SELECT 'Observation', 'Patient', patient_reference FROM current_observations
    UNION ALL SELECT 'Observation', 'Encounter', encounter_reference FROM current_observations
), targets AS (
    SELECT 'Patient' AS kind, patient_id AS id FROM current_patients
    UNION ALL SELECT 'Encounter', encounter_id FROM current_encounters
)
SELECT source_type, target_type,
       CASE WHEN reference IS NULL THEN 'missing'
            WHEN split_part(reference, '/', 2) = '' THEN 'malformed'
            WHEN split_part(reference, '/', 1) <> target_type THEN 'wrong_type'
            WHEN id IS NULL THEN 'orphan'
            ELSE 'resolved' END AS outcome,
       count(*) AS records, count(DISTINCT reference) AS distinct_references, count(id) AS matched_by_id
FROM links
LEFT JOIN targets ON kind = target_type AND id = string_split(reference, '/')[2]
GROUP BY ALL
