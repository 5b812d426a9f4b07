SELECT *, updated_at AS __START_AT,
       lead(updated_at) OVER (PARTITION BY patient_id ORDER BY updated_at) AS __END_AT
FROM (SELECT DISTINCT ON (patient_id, updated_at) *
      FROM patient_deliveries
      WHERE patient_id IS NOT NULL AND updated_at IS NOT NULL
      ORDER BY extraction_timestamp DESC, COLUMNS(*) DESC NULLS LAST)
