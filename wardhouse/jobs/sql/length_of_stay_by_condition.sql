SELECT encounter_class, condition_name, count(*) AS encounters, avg(nights) AS mean_days,
       quantile_cont(nights::DOUBLE, 0.5) AS median_days, quantile_cont(nights::DOUBLE, 0.9) AS p90_days,
       max(nights) AS max_days
FROM (SELECT DISTINCT encounter_id, encounter_class, condition_name, length_of_stay_days AS nights
      FROM gold_encounter_master WHERE length_of_stay_days >= 0)
GROUP BY ALL
