WITH compared AS (
    SELECT *, tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY patient_id ORDER BY updated_at) AS opens
    FROM (SELECT *, json_array(last_name, first_name, birth_date, gender, is_active, is_deceased,
                               marital_status, primary_phone_or_email, city, state, country,
                               postal_code, primary_language) AS tracked
          FROM silver_patient_history)
), numbered AS (
    SELECT * EXCLUDE (tracked, opens),
           sum(opens::INTEGER) OVER (PARTITION BY patient_id ORDER BY updated_at) AS run
    FROM compared
)
SELECT * EXCLUDE (run) REPLACE (min(updated_at) OVER same_run AS __START_AT),
       count(*) OVER same_run AS versions_merged
FROM numbered
WINDOW same_run AS (PARTITION BY patient_id, run)
QUALIFY updated_at = max(updated_at) OVER same_run
