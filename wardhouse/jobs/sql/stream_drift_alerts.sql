SELECT resource_type, path, count(*) AS rescued_rows,
       min(extraction_timestamp) AS first_seen, max(extraction_timestamp) AS last_seen
FROM (SELECT resource_type, extraction_timestamp,
             unnest(IF(json_type(rescued) = 'OBJECT', list_distinct(json_keys(rescued)), ['_corrupt'])) AS path
      FROM (SELECT *, TRY_CAST(_rescued_data AS JSON) AS rescued
            FROM all_deliveries WHERE _rescued_data IS NOT NULL))
GROUP BY ALL
