WITH versions AS (
    SELECT resource_type, id, updated_at, min(extraction_timestamp) AS first_extracted
    FROM all_deliveries WHERE id IS NOT NULL AND updated_at IS NOT NULL GROUP BY ALL
), flagged AS (
    SELECT *, (first_extracted::DATE - updated_at::DATE)::INTEGER AS delay_days,
           delay_days > 2 AS beyond_lookback,
           EXISTS (SELECT 1 FROM versions newer
                   WHERE newer.resource_type = v.resource_type AND newer.id = v.id
                     AND newer.updated_at > v.updated_at
                     AND newer.first_extracted < v.first_extracted) AS out_of_order
    FROM versions v
)
SELECT * FROM flagged WHERE beyond_lookback OR out_of_order
