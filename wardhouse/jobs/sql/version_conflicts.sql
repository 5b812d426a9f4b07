WITH delivered AS (
    SELECT 'Patient' AS resource_type, patient_id AS id, updated_at, to_json(d) AS whole
    FROM patient_deliveries d
    UNION ALL SELECT 'Encounter', encounter_id, updated_at, to_json(d) FROM encounter_deliveries d
    UNION ALL SELECT 'Condition', condition_id, updated_at, to_json(d) FROM condition_deliveries d
    UNION ALL SELECT 'Observation', observation_id, updated_at, to_json(d) FROM observation_deliveries d
), compared AS (
    SELECT resource_type, id, updated_at, count(*) AS deliveries,
           list(DISTINCT json_merge_patch(whole,
               '{"extraction_timestamp": null, "api_url_or_params": null, "_rescued_data": null}'
           )) AS contents
    FROM delivered
    WHERE id IS NOT NULL AND updated_at IS NOT NULL
    GROUP BY ALL
)
SELECT resource_type, id, updated_at, deliveries, len(contents) AS variants,
       array_to_string(list_sort(
           [field FOR field IN json_keys(contents[1])
            IF list_unique([json_extract(one, '$.' || field) FOR one IN contents]) > 1]
       ), ',') AS differing_columns
FROM compared
WHERE len(contents) > 1
