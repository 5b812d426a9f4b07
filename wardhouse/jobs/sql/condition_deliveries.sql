-- Every bronze condition row, flattened.
SELECT id AS condition_id,
       instant(meta.lastUpdated) AS updated_at,
       subject.reference AS patient_reference,
       encounter.reference AS encounter_reference,
       clinicalStatus.coding[1].code AS clinical_status,
       verificationStatus.coding[1].code AS verification_status,
       severity.coding[1].display AS severity,
       code.coding[1].display AS condition_name,
       instant(onsetDateTime) AS onset_time,
       instant(recordedDate) AS recorded_time,
       timezone('UTC', extraction_timestamp) AS extraction_timestamp,
       api_url_or_params,
       _rescued_data
FROM condition_records
