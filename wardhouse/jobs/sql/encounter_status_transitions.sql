WITH spells AS (
    SELECT encounter_id, updated_at, status FROM silver_encounter_history
    WINDOW in_order AS (PARTITION BY encounter_id ORDER BY updated_at)
    QUALIFY row_number() OVER in_order = 1 OR status IS DISTINCT FROM lag(status) OVER in_order
), moves AS (
    SELECT encounter_id, status AS from_status, lead(status) OVER in_order AS to_status,
           date_diff('microsecond', updated_at, lead(updated_at) OVER in_order) / 3.6e9 AS lasted
    FROM spells
    WINDOW in_order AS (PARTITION BY encounter_id ORDER BY updated_at)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT encounter_id) AS encounters,
       avg(lasted) AS mean_hours, max(lasted) AS max_hours
FROM moves
WHERE lasted IS NOT NULL
GROUP BY ALL
