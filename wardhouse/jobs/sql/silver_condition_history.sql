SELECT *, updated_at AS __START_AT,
       lead(updated_at) OVER (PARTITION BY condition_id ORDER BY updated_at) AS __END_AT
FROM (SELECT DISTINCT ON (condition_id, updated_at) *
      FROM condition_deliveries
      WHERE condition_id IS NOT NULL AND updated_at IS NOT NULL
      ORDER BY extraction_timestamp DESC, COLUMNS(*) DESC NULLS LAST)
