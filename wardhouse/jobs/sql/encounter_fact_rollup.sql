SELECT encounter_id, encounter_class,
       coalesce(conditions, 0) AS conditions, coalesce(severe, 0) AS severe_conditions, condition_names,
       coalesce(observations, 0) AS observations, coalesce(kinds, 0) AS observation_kinds,
       first_observed, last_observed
FROM current_encounters
LEFT JOIN (SELECT encounter_id, count(*) AS conditions, count(*) FILTER (severity = 'Severe') AS severe,
                  string_agg(DISTINCT condition_name, '|' ORDER BY condition_name) AS condition_names
           FROM current_conditions GROUP BY ALL) USING (encounter_id)
LEFT JOIN (SELECT encounter_id, count(*) AS observations, count(DISTINCT observation_name) AS kinds,
                  min(effective_timestamp) AS first_observed, max(effective_timestamp) AS last_observed
           FROM current_observations GROUP BY ALL) USING (encounter_id)
