WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY condition_name) AS holders
    FROM (SELECT DISTINCT patient_id, condition_name FROM current_conditions
          WHERE patient_id <> '' AND condition_name IS NOT NULL)
)
SELECT *, patients_both * (SELECT count(DISTINCT patient_id) FROM held) / (patients_a * patients_b) AS lift
FROM (SELECT a.condition_name AS condition_a, b.condition_name AS condition_b,
             count(*) AS patients_both, a.holders AS patients_a, b.holders AS patients_b
      FROM held a JOIN held b ON a.patient_id = b.patient_id AND a.condition_name < b.condition_name
      GROUP BY ALL)
