-- Every bronze encounter row, flattened.
SELECT id AS encounter_id,
       instant(meta.lastUpdated) AS updated_at,
       status,
       subject.reference AS patient_reference,
       participant[1].individual.reference AS practitioner_reference,
       class.display AS encounter_class,
       type[1].text AS encounter_type,
       reasonCode[1].coding[1].display AS primary_reason,
       hospitalization.admitSource.coding[1].display AS admit_source,
       hospitalization.dischargeDisposition.coding[1].display AS discharge_disposition,
       instant(period.start) AS admission_time,
       instant(period."end") AS discharge_time,
       timezone('UTC', extraction_timestamp) AS extraction_timestamp,
       api_url_or_params,
       _rescued_data
FROM encounter_records
