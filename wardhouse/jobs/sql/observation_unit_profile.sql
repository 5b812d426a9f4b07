SELECT observation_name, unit, count(*) AS measurements, avg(r.value_numeric) AS mean_value,
       count(*) / sum(count(*)) OVER (PARTITION BY observation_name) AS "share"
FROM rescued_value_recovery r JOIN current_observations USING (observation_id)
WHERE observation_name IS NOT NULL AND isfinite(r.value_numeric)
GROUP BY observation_name, unit
