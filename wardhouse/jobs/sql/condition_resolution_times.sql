WITH activated AS (
    SELECT condition_id, min(updated_at) AS active_at
    FROM silver_condition_history WHERE clinical_status = 'active' GROUP BY ALL
), courses AS (
    SELECT *, (SELECT min(updated_at) FROM silver_condition_history v
               WHERE v.condition_id = a.condition_id AND clinical_status = 'resolved'
                 AND updated_at > active_at) AS resolved_at
    FROM activated a
)
SELECT condition_id, condition_name, active_at, resolved_at,
       date_diff('microsecond', active_at, resolved_at) / 8.64e10 AS days_to_resolve,
       EXISTS (SELECT 1 FROM silver_condition_history v
               WHERE v.condition_id = c.condition_id AND v.updated_at > resolved_at
                 AND v.clinical_status IN ('active', 'recurrence')) AS recurred
FROM courses c JOIN current_conditions USING (condition_id)
