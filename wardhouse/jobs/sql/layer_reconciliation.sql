WITH fates AS (
    SELECT resource_type,
           CASE WHEN id IS NULL OR updated_at IS NULL THEN 'dropped'
                WHEN row_number() OVER (PARTITION BY resource_type, id, updated_at) > 1 THEN 'duplicate'
                WHEN updated_at < max(updated_at) OVER (PARTITION BY resource_type, id) THEN 'closed'
                WHEN resource_type <> 'Condition' OR id IN (
                     SELECT condition_id FROM current_conditions JOIN current_encounters USING (encounter_id))
                THEN 'published'
                ELSE 'unpublished' END AS fate
    FROM all_deliveries
)
SELECT resource_type,
       count(fate) AS bronze_rows,
       count(*) FILTER (fate = 'dropped') AS dropped_rows,
       count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
       count(*) FILTER (fate = 'closed') AS closed_versions,
       count(*) FILTER (fate = 'published') AS published_records,
       count(*) FILTER (fate = 'unpublished') AS unpublished_records
FROM resource_types LEFT JOIN fates USING (resource_type)
GROUP BY ALL
