SELECT resource_type, extraction_timestamp,
       count(*) AS rows_read,
       count(*) FILTER (id IS NULL) AS null_keys,
       count(id) FILTER (updated_at IS NULL) AS null_sequences,
       count(id) FILTER (updated_at IS NOT NULL AND arrival = 1) AS new_versions,
       count(id) FILTER (updated_at IS NOT NULL AND arrival > 1) AS duplicates,
       count(_rescued_data) AS rescued_rows
FROM (SELECT *, row_number() OVER (PARTITION BY resource_type, id, updated_at
                                   ORDER BY extraction_timestamp) AS arrival
      FROM all_deliveries)
GROUP BY ALL
