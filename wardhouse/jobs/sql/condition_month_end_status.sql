SELECT opening::DATE AS "month", condition_name, clinical_status, count(*) AS conditions,
       count(DISTINCT nullif(string_split(patient_reference, '/')[2], '')) AS patients
FROM generate_series(DATE '2024-07-01', DATE '2025-06-01', INTERVAL 1 MONTH) AS calendar(opening)
JOIN silver_condition_history
  ON __START_AT < opening + INTERVAL 1 MONTH
 AND coalesce(__END_AT, 'infinity') >= opening + INTERVAL 1 MONTH
GROUP BY ALL
