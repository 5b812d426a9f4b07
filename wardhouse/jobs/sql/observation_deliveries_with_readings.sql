-- Every bronze observation row, flattened, and the values of its components.
SELECT id AS observation_id,
       instant(meta.lastUpdated) AS updated_at,
       status,
       subject.reference AS patient_reference,
       encounter.reference AS encounter_reference,
       category[1].coding[1].display AS category_name,
       code.coding[1].display AS observation_name,
       instant(effectiveDateTime) AS effective_timestamp,
       instant(issued) AS issued_timestamp,
       valueQuantity.value AS value_numeric,
       valueString AS value_text,
       valueBoolean AS value_boolean,
       timezone('UTC', extraction_timestamp) AS extraction_timestamp,
       api_url_or_params,
       _rescued_data,
       [part.valueQuantity.value FOR part IN component] AS readings
FROM observation_records
