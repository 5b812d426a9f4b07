SELECT grouping(gender, state, age_band)::INTEGER AS rollup_level, gender, state, age_band,
       count(*) AS patients,
       count(*) FILTER (is_active) AS active_patients,
       count(*) FILTER (is_deceased) AS deceased_patients,
       avg(current_age) FILTER (current_age >= 0) AS mean_age
FROM (SELECT *, IF(current_age >= 0, floor(current_age / 10) * 10, NULL)::INTEGER AS age_band
      FROM gold_patient_snapshot)
GROUP BY CUBE (gender, state, age_band)
HAVING count(*) > 0
