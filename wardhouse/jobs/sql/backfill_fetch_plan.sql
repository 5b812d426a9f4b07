SELECT *, base_url || '/' || resource_type || '?_lastUpdated=' || fetch_date AS url
FROM (SELECT *, unnest(generate_series(DATE '2024-07-01', DATE '2025-06-28', INTERVAL 1 DAY))::DATE
             AS fetch_date
      FROM site_resources)
WHERE NOT EXISTS (
    SELECT 1 FROM audit_log
    WHERE objects_processed = resource_type AND status = 'SUCCESS'
      AND timezone('UTC', run_timestamp)::DATE - fetch_date IN (1, 2))
