WITH visits AS (
    SELECT date_trunc('month', admission_time)::DATE AS "month", encounter_class,
           nullif(patient_id, '') AS person, min("month") OVER (PARTITION BY patient_id) AS first_month
    FROM current_encounters WHERE admission_time IS NOT NULL
), monthly AS (
    SELECT "month", encounter_class, count(*) AS encounters, count(DISTINCT person) AS patients,
           count(DISTINCT person) FILTER ("month" = first_month) AS new_patients
    FROM visits GROUP BY ALL
)
SELECT m.*, m.encounters - coalesce(earlier.encounters, 0) AS change_from_previous
FROM monthly m
LEFT JOIN monthly earlier
       ON earlier.encounter_class IS NOT DISTINCT FROM m.encounter_class
      AND earlier.month + INTERVAL 1 MONTH = m.month
