SELECT * EXCLUDE (__START_AT, __END_AT) FROM silver_encounter_history WHERE __END_AT IS NULL
