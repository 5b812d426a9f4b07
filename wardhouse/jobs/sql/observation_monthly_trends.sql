SELECT date_trunc('month', effective_timestamp)::DATE AS "month", category_name, observation_name, gender,
       count(*) AS observations, count(finite) AS numeric_values,
       avg(finite) AS mean_value, min(finite) AS min_value, max(finite) AS max_value,
       avg(value_boolean::INTEGER) AS true_share
FROM (SELECT *, IF(isfinite(value_numeric), value_numeric, NULL) AS finite
      FROM gold_observation_analytics WHERE effective_timestamp IS NOT NULL)
GROUP BY ALL
