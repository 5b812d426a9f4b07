SELECT encounter_id, e.patient_id, admission_time, v.__START_AT AS patient_version_at,
       v.gender, v.city, v.state, v.marital_status,
       CASE WHEN v.patient_id IS NOT NULL THEN v.city IS DISTINCT FROM p.city END AS moved_since
FROM current_encounters e
LEFT JOIN silver_patient_history v
       ON v.patient_id = e.patient_id
      AND v.__START_AT <= admission_time AND coalesce(v.__END_AT, 'infinity') > admission_time
LEFT JOIN current_patients p ON p.patient_id = e.patient_id
