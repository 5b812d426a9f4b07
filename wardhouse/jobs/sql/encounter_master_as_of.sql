SELECT e.encounter_id, encounter_class, admission_time, discharge_time,
       date_diff('day', admission_time::DATE, discharge_time::DATE)::INTEGER AS length_of_stay_days,
       admit_source, discharge_disposition,
       p.patient_id, gender, city, state, marital_status,
       condition_name, clinical_status, severity
FROM (SELECT *, TIMESTAMP '2025-02-15' AS moment FROM silver_encounter_history) e
LEFT JOIN silver_patient_history p
       ON p.patient_id = string_split(e.patient_reference, '/')[2]
      AND p.__START_AT <= moment AND coalesce(p.__END_AT, 'infinity') > moment
LEFT JOIN silver_condition_history c
       ON e.encounter_id = string_split(c.encounter_reference, '/')[2]
      AND c.__START_AT <= moment AND coalesce(c.__END_AT, 'infinity') > moment
WHERE e.__START_AT <= moment AND coalesce(e.__END_AT, 'infinity') > moment
