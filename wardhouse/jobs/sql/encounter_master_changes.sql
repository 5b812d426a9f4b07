WITH e AS (
    SELECT DISTINCT ON (encounter_id) * FROM encounter_deliveries
    WHERE encounter_id IS NOT NULL AND updated_at IS NOT NULL AND extraction_timestamp < '2025-06-01'
    ORDER BY updated_at DESC, extraction_timestamp DESC, COLUMNS(*) DESC NULLS LAST
), p AS (
    SELECT DISTINCT ON (patient_id) * FROM patient_deliveries
    WHERE patient_id IS NOT NULL AND updated_at IS NOT NULL AND extraction_timestamp < '2025-06-01'
    ORDER BY updated_at DESC, extraction_timestamp DESC, COLUMNS(*) DESC NULLS LAST
), c AS (
    SELECT DISTINCT ON (condition_id) * FROM condition_deliveries
    WHERE condition_id IS NOT NULL AND updated_at IS NOT NULL AND extraction_timestamp < '2025-06-01'
    ORDER BY updated_at DESC, extraction_timestamp DESC, COLUMNS(*) DESC NULLS LAST
), signed AS (
    SELECT *, 1 AS sign FROM gold_encounter_master
    UNION ALL
    SELECT encounter_id, encounter_class, admission_time, discharge_time,
           date_diff('day', admission_time::DATE, discharge_time::DATE)::INTEGER,
           admit_source, discharge_disposition, patient_id, gender, city, state, marital_status,
           condition_name, clinical_status, severity, -1
    FROM e
    LEFT JOIN p ON patient_id = string_split(e.patient_reference, '/')[2]
    LEFT JOIN c ON encounter_id = string_split(encounter_reference, '/')[2]
)
SELECT * EXCLUDE (sign), sum(sign)::BIGINT AS row_delta FROM signed GROUP BY ALL HAVING row_delta <> 0
