SELECT admit_source, discharge_disposition, count(*) AS encounters,
       count(*) / sum(count(*)) OVER (PARTITION BY admit_source) AS share_of_source,
       avg(length_of_stay_days) FILTER (length_of_stay_days >= 0) AS mean_stay_days
FROM current_encounters
WHERE coalesce(admit_source, discharge_disposition) IS NOT NULL
GROUP BY admit_source, discharge_disposition
