WITH sent AS (
    SELECT 'Patient' AS resource_type, patient_reference AS reference FROM current_encounters
    UNION ALL SELECT 'Patient', patient_reference FROM current_conditions
    UNION ALL SELECT 'Patient', patient_reference FROM current_observations
    UNION ALL SELECT 'Encounter', encounter_reference FROM current_conditions
    UNION ALL SELECT 'Encounter', encounter_reference FROM current_observations
), wanted AS (
    SELECT resource_type, trim(string_split(reference, '/')[2], E' \t\r\n') AS id
    FROM sent
    WHERE trim(string_split(reference, '/')[1], E' \t\r\n') = resource_type
)
SELECT resource_type, id, count(*) AS referring_records,
       'https://records.example/r4/' || resource_type || '/' || url_encode(id) AS url
FROM wanted
ANTI JOIN (SELECT resource_type, trim(id, E' \t\r\n') AS id FROM all_deliveries) USING (resource_type, id)
WHERE id <> ''
GROUP BY resource_type, id
