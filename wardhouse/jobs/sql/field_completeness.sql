WITH kept AS (
    SELECT 'Patient' AS resource_type, updated_at, to_json(v) AS whole FROM silver_patient_history v
    UNION ALL SELECT 'Encounter', updated_at, to_json(v) FROM silver_encounter_history v
    UNION ALL SELECT 'Condition', updated_at, to_json(v) FROM silver_condition_history v
    UNION ALL SELECT 'Observation', updated_at, to_json(v) FROM silver_observation_history v
), monthly AS (
    SELECT resource_type, date_trunc('month', updated_at)::DATE AS "month", column_name,
           count(*) AS versions,
           count(*) FILTER (kind <> 'NULL') AS filled
    FROM (SELECT resource_type, updated_at,
                 unnest(json_keys(whole)) AS column_name, unnest(json_type(whole, '$.*')) AS kind
          FROM kept)
    WHERE column_name NOT IN (lower(resource_type) || '_id', 'updated_at', 'extraction_timestamp',
                              'api_url_or_params', '_rescued_data', '__START_AT', '__END_AT')
    GROUP BY ALL
)
SELECT m.*, m.filled / m.versions AS filled_share,
       coalesce(2 * m.filled * earlier.versions < earlier.filled * m.versions, false) AS vanished
FROM monthly m
LEFT JOIN monthly earlier
       ON earlier.resource_type = m.resource_type AND earlier.column_name = m.column_name
      AND earlier.month + INTERVAL 1 MONTH = m.month
