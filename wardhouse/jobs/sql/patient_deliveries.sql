-- Every bronze patient row, flattened.
SELECT id AS patient_id,
       instant(meta.lastUpdated) AS updated_at,
       name[1].family AS last_name,
       name[1].given[1] AS first_name,
       CASE WHEN instant(birthDate) IS NOT NULL
            THEN TRY_CAST(left(left(birthDate, 10) || '-01-01', 10) AS DATE) END AS birth_date,
       gender,
       active AS is_active,
       deceasedBoolean AS is_deceased,
       maritalStatus.text AS marital_status,
       telecom[1].value AS primary_phone_or_email,
       address[1].city AS city,
       address[1].state AS state,
       address[1].country AS country,
       address[1].postalCode AS postal_code,
       communication[1].language.text AS primary_language,
       timezone('UTC', extraction_timestamp) AS extraction_timestamp,
       api_url_or_params,
       _rescued_data
FROM patient_records
