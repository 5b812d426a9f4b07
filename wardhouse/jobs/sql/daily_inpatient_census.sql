SELECT midnight::DATE AS census_date,
       count(*) FILTER (came = midnight) AS admissions,
       count(*) FILTER (went = midnight) AS discharges,
       count(came) FILTER (went IS NULL OR went > midnight) AS occupied
FROM generate_series(DATE '2024-07-01', DATE '2025-06-30', INTERVAL 1 DAY) AS calendar(midnight)
LEFT JOIN (SELECT admission_time::DATE AS came, discharge_time::DATE AS went
           FROM inpatient_stays
           WHERE discharge_time IS NULL OR discharge_time >= admission_time) ON came <= midnight
GROUP BY midnight
