SELECT * FROM current_encounters
WHERE encounter_class = 'inpatient encounter' AND admission_time IS NOT NULL
