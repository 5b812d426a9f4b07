SELECT *, patients / population AS prevalence,
       rank() OVER (PARTITION BY state ORDER BY patients DESC)::INTEGER AS state_rank
FROM (SELECT state, condition_name, count(DISTINCT patient_id) AS patients, population
      FROM current_conditions
      JOIN (SELECT patient_id, state, count(*) OVER (PARTITION BY state) AS population
            FROM current_patients) USING (patient_id)
      WHERE clinical_status IN ('active', 'recurrence') AND condition_name IS NOT NULL
        AND patient_id <> ''
      GROUP BY ALL)
