WITH texts AS (
    SELECT *, [IF(json_type(member) = 'VARCHAR', json_extract_string(member, '$'), NULL)
               FOR member IN json_extract(TRY_CAST(_rescued_data AS JSON),
                   ['$."valueQuantity.unit"', '$."valueQuantity.value"', '$.issuedAt'])] AS rescued
    FROM current_observations
), recovered AS (
    SELECT *, IF(regexp_full_match(rescued[2], ' *-?[0-9]+(\.[0-9]+)? *'),
                 TRY_CAST(rescued[2] AS DOUBLE), NULL) AS quoted_number
    FROM texts
)
SELECT observation_id,
       coalesce(r.value_numeric, quoted_number) AS value_numeric,
       CASE WHEN r.value_numeric IS NOT NULL THEN 'typed'
            WHEN quoted_number IS NOT NULL THEN 'rescued'
            WHEN rescued[2] IS NOT NULL THEN 'unreadable'
            ELSE 'none' END AS value_source,
       rescued[1] AS unit,
       coalesce(issued_timestamp, instant(rescued[3])) AS issued_timestamp
FROM recovered r
