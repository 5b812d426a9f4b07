WITH RECURSIVE cleaned AS (
    SELECT patient_id, birth_date,
           nullif(lower(trim(primary_phone_or_email, ' ')), '') AS contact,
           nullif(lower(trim(last_name, ' ')), '') AS surname,
           nullif(lower(trim(first_name, ' ')), '') AS forename
    FROM current_patients
), anchored AS (
    SELECT patient_id, min(patient_id) OVER (PARTITION BY contact) AS anchor
    FROM cleaned WHERE contact IS NOT NULL
    UNION
    SELECT patient_id, min(patient_id) OVER (PARTITION BY surname, forename, birth_date)
    FROM cleaned WHERE surname IS NOT NULL AND forename IS NOT NULL AND birth_date IS NOT NULL
), links AS (
    SELECT patient_id AS one, anchor AS other FROM anchored UNION SELECT anchor, patient_id FROM anchored
), reached AS (
    SELECT patient_id, patient_id AS origin FROM cleaned
    UNION
    SELECT other, origin FROM reached JOIN links ON one = patient_id WHERE origin < other
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT patient_id, min(origin) AS cluster_id FROM reached GROUP BY ALL)
