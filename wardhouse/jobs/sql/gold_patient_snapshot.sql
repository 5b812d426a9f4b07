SELECT *, date_diff('day', birth_date, DATE '2025-06-30') / 365.25::DOUBLE AS current_age
FROM current_patients
