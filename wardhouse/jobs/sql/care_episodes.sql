WITH spans AS (
    SELECT patient_id, admission_time AS began, greatest(admission_time, discharge_time) AS ended
    FROM current_encounters WHERE patient_id <> '' AND admission_time IS NOT NULL
), openings AS (
    SELECT DISTINCT patient_id, began AS episode_start FROM spans s
    WHERE NOT EXISTS (SELECT 1 FROM spans earlier
                      WHERE earlier.patient_id = s.patient_id AND earlier.began < s.began
                        AND s.began <= earlier.ended + INTERVAL 24 HOUR)
)
SELECT s.patient_id,
       row_number() OVER (PARTITION BY s.patient_id ORDER BY episode_start)::INTEGER AS episode_no,
       episode_start, max(ended) AS episode_end, count(*) AS encounters
FROM spans s ASOF JOIN openings o ON o.patient_id = s.patient_id AND began >= episode_start
GROUP BY s.patient_id, episode_start
