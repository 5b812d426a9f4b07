SELECT patient_id, gender, birth_date,
       coalesce(encounters, 0) AS encounters, coalesce(nights, 0)::BIGINT AS inpatient_days,
       coalesce(conditions, 0) AS conditions, coalesce(ongoing, 0) AS active_conditions,
       coalesce(observations, 0) AS observations, last_admission, last_observed
FROM current_patients
LEFT JOIN (SELECT patient_id, count(*) AS encounters, max(admission_time) AS last_admission,
                  sum(length_of_stay_days)
                      FILTER (encounter_class = 'inpatient encounter' AND length_of_stay_days > 0) AS nights
           FROM current_encounters GROUP BY ALL) USING (patient_id)
LEFT JOIN (SELECT patient_id, count(*) AS conditions,
                  count(*) FILTER (clinical_status IN ('active', 'recurrence')) AS ongoing
           FROM current_conditions GROUP BY ALL) USING (patient_id)
LEFT JOIN (SELECT patient_id, count(*) AS observations, max(effective_timestamp) AS last_observed
           FROM current_observations GROUP BY ALL) USING (patient_id)
