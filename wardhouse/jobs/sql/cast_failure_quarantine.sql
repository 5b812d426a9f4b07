WITH sent AS (
    SELECT 'Patient' AS resource_type, id,
           unnest(['meta.lastUpdated', 'birthDate']) AS field,
           unnest([meta.lastUpdated, birthDate]) AS raw_value
    FROM patient_records
    UNION ALL
    SELECT 'Encounter', id, unnest(['meta.lastUpdated', 'period.start', 'period.end']),
           unnest([meta.lastUpdated, period.start, period."end"])
    FROM encounter_records
    UNION ALL
    SELECT 'Condition', id, unnest(['meta.lastUpdated', 'onsetDateTime', 'recordedDate']),
           unnest([meta.lastUpdated, onsetDateTime, recordedDate])
    FROM condition_records
    UNION ALL
    SELECT 'Observation', id, unnest(['meta.lastUpdated', 'effectiveDateTime', 'issued']),
           unnest([meta.lastUpdated, effectiveDateTime, issued])
    FROM observation_records
)
SELECT *, count(*) AS deliveries
FROM sent
WHERE raw_value IS NOT NULL AND instant(raw_value) IS NULL
GROUP BY ALL
