WITH runs AS (
    SELECT objects_processed AS resource_type, timezone('UTC', run_timestamp) AS ran,
           status <> 'SUCCESS' AS failed,
           max(IF(failed, NULL, ran)) OVER (PARTITION BY objects_processed) AS succeeded
    FROM audit_log
    WHERE ran <= TIMESTAMP '2025-06-30 06:00:00'
)
SELECT resource_type,
       count(ran) AS runs,
       count(*) FILTER (failed) AS failed_runs,
       max(ran) AS last_run,
       max(succeeded) AS last_success,
       count(*) FILTER (failed AND (succeeded IS NULL OR ran > succeeded)) AS failures_since_success,
       coalesce(last_success >= TIMESTAMP '2025-06-29 06:00:00', false) AS is_fresh
FROM resource_types LEFT JOIN runs USING (resource_type)
GROUP BY resource_type
