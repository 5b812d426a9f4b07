WITH winners AS (
    SELECT DISTINCT ON (observation_id) * FROM observation_deliveries_with_readings
    WHERE observation_id IS NOT NULL AND updated_at IS NOT NULL
    ORDER BY updated_at DESC, extraction_timestamp DESC, COLUMNS(* EXCLUDE (readings)) DESC NULLS LAST,
             [(reading IS NOT NULL, reading) FOR reading IN readings] DESC NULLS LAST
)
SELECT observation_id, (generate_subscripts(readings, 1) - 1)::INTEGER AS component_pos,
       string_split(patient_reference, '/')[2] AS patient_id, observation_name, effective_timestamp,
       unnest(readings) AS component_value
FROM winners
