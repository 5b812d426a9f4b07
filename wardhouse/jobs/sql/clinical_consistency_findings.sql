WITH facts AS (
    SELECT 'Encounter' AS resource_type, encounter_id AS id, patient_id, NULL AS visit,
           admission_time AS happened
    FROM current_encounters
    UNION ALL
    SELECT 'Condition', condition_id, patient_id, encounter_id, recorded_time FROM current_conditions
    UNION ALL
    SELECT 'Observation', observation_id, patient_id, encounter_id, effective_timestamp
    FROM current_observations
)
SELECT resource_type, id, 'before_birth' AS "rule"
FROM facts JOIN current_patients USING (patient_id)
WHERE patient_id <> '' AND happened::DATE < birth_date
UNION ALL
SELECT resource_type, id, 'other_patient'
FROM facts f JOIN current_encounters e ON encounter_id = visit
WHERE '' NOT IN (visit, f.patient_id, e.patient_id) AND f.patient_id <> e.patient_id
UNION ALL
SELECT 'Encounter', encounter_id, 'ends_before_start'
FROM current_encounters WHERE discharge_time < admission_time
UNION ALL
SELECT 'Observation', observation_id, 'issued_before_effective'
FROM current_observations WHERE issued_timestamp::DATE < effective_timestamp::DATE
