SELECT *, rank() OVER (PARTITION BY "month" ORDER BY encounters DESC)::INTEGER AS month_rank
FROM (SELECT string_split(practitioner_reference, '/')[2] AS practitioner_id,
             date_trunc('month', admission_time)::DATE AS "month",
             count(*) AS encounters,
             count(DISTINCT nullif(patient_id, '')) AS patients,
             sum(greatest(date_diff('microsecond', admission_time, discharge_time), 0)) / 3.6e9
                 AS encounter_hours
      FROM current_encounters
      WHERE admission_time IS NOT NULL AND practitioner_id <> ''
      GROUP BY ALL)
