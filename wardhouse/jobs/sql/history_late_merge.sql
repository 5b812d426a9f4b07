WITH stored AS (
    SELECT encounter_id, updated_at, max(extraction_timestamp) AS loaded,
           lead(updated_at) OVER (PARTITION BY encounter_id ORDER BY updated_at) AS ended
    FROM encounter_deliveries
    WHERE extraction_timestamp < TIMESTAMP '2025-06-01' AND updated_at IS NOT NULL
    GROUP BY encounter_id, updated_at
)
SELECT h.encounter_id, __START_AT, __END_AT, status, discharge_time, extraction_timestamp,
       CASE WHEN loaded IS NULL THEN
                 IF(EXISTS (SELECT 1 FROM stored later
                            WHERE later.encounter_id = h.encounter_id AND later.updated_at > h.updated_at),
                    'inserted_late', 'inserted')
            WHEN ended IS DISTINCT FROM __END_AT THEN 'end_changed'
            WHEN loaded <> extraction_timestamp THEN 'redelivered'
            ELSE 'unchanged' END AS merge_action
FROM silver_encounter_history h
LEFT JOIN stored s ON s.encounter_id = h.encounter_id AND s.updated_at = h.updated_at
