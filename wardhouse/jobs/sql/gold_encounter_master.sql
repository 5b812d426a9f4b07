SELECT e.encounter_id, encounter_class, admission_time, discharge_time, length_of_stay_days,
       admit_source, discharge_disposition,
       p.patient_id, gender, city, state, marital_status,
       condition_name, clinical_status, severity
FROM current_encounters e
LEFT JOIN current_patients p ON p.patient_id = e.patient_id
LEFT JOIN current_conditions c ON c.encounter_id = e.encounter_id
