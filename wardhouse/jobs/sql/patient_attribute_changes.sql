SELECT patient_id, updated_at AS changed_at, attribute,
       lag(new_value) OVER in_order AS old_value, new_value
FROM (SELECT patient_id, updated_at,
             COLUMNS(* EXCLUDE (patient_id, updated_at, extraction_timestamp, api_url_or_params,
                                _rescued_data, __START_AT, __END_AT))::VARCHAR
      FROM silver_patient_history)
UNPIVOT INCLUDE NULLS (new_value FOR attribute IN (COLUMNS(* EXCLUDE (patient_id, updated_at))))
WINDOW in_order AS (PARTITION BY patient_id, attribute ORDER BY updated_at)
QUALIFY row_number() OVER in_order > 1 AND old_value IS DISTINCT FROM new_value
