SELECT * REPLACE (timezone('UTC', run_timestamp) AS run_timestamp) FROM audit_log
UNION ALL
SELECT TIMESTAMP '2025-06-30 06:00:00', 'REST_API_INGESTION', 'clinical_catalog',
       IF(resource_type IN (SELECT resource_type FROM requested_pages WHERE failed), 'FAILED', 'SUCCESS'),
       resource_type
FROM resource_types
