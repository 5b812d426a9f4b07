WITH rules AS (
    SELECT * FROM unit_conversions WHERE factor IS NOT NULL
), standards AS (
    SELECT observation_name, arg_max(standard_unit, conversion_id) AS standard_unit
    FROM rules GROUP BY ALL
), newest AS (
    SELECT DISTINCT ON (observation_name, unit, standard_unit) * FROM rules ORDER BY conversion_id DESC
)
SELECT observation_id, patient_id, observation_name, effective_timestamp, v.value_numeric, unit,
       IF(unit = standard_unit, v.value_numeric,
          v.value_numeric * factor + coalesce(value_offset, 0)) AS standard_value,
       standard_unit,
       CASE WHEN unit IS NULL THEN 'no_unit'
            WHEN unit = standard_unit THEN 'standard'
            WHEN factor IS NOT NULL THEN 'converted'
            ELSE 'no_rule' END AS outcome
FROM rescued_value_recovery v
JOIN current_observations USING (observation_id)
LEFT JOIN standards USING (observation_name)
LEFT JOIN newest USING (observation_name, unit, standard_unit)
WHERE isfinite(v.value_numeric)
