SELECT s.encounter_id, s.patient_id, s.discharge_time,
       n.encounter_id AS next_encounter_id, n.admission_time AS next_admission_time,
       coalesce(n.admission_time <= s.discharge_time + INTERVAL 720 HOUR, false) AS readmitted
FROM inpatient_stays s
LEFT JOIN inpatient_stays n ON n.patient_id = s.patient_id AND n.admission_time > s.discharge_time
WHERE s.patient_id <> '' AND s.discharge_time >= s.admission_time
QUALIFY row_number() OVER (PARTITION BY s.encounter_id ORDER BY n.admission_time, n.encounter_id) = 1
