SELECT observation_id, updated_at, status, value_numeric, value_text, value_boolean,
       extraction_timestamp, first_extracted, deliveries
FROM silver_observation_history
JOIN (SELECT observation_id, updated_at,
             min(extraction_timestamp) AS first_extracted, count(*) AS deliveries
      FROM observation_deliveries GROUP BY ALL) USING (observation_id, updated_at)
