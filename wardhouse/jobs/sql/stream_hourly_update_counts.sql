SELECT resource_type, date_trunc('hour', updated_at) AS hour_start, count(*) AS deliveries,
       count(DISTINCT (id, updated_at)) AS versions, max(extraction_timestamp) AS last_extracted
FROM all_deliveries
WHERE id IS NOT NULL AND updated_at IS NOT NULL
GROUP BY ALL
