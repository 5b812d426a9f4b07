SELECT * FROM gold_encounter_master
