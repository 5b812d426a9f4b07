SELECT observation_id, o.patient_id, effective_timestamp, e.encounter_id
FROM current_observations o
LEFT JOIN current_encounters e
       ON e.patient_id = nullif(o.patient_id, '')
      AND effective_timestamp BETWEEN admission_time AND discharge_time
WHERE NOT EXISTS (SELECT 1 FROM current_encounters known
                  WHERE known.encounter_id = nullif(o.encounter_id, ''))
QUALIFY row_number() OVER (PARTITION BY observation_id ORDER BY admission_time DESC, e.encounter_id) = 1
