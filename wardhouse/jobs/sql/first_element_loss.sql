WITH lengths AS (
    SELECT 'Patient' AS resource_type,
           unnest(['name', 'name[0].given', 'telecom', 'address', 'communication']) AS path,
           unnest([list(len(name)), list(len(name[1].given)), list(len(telecom)),
                   list(len(address)), list(len(communication))]) AS sizes
    FROM patient_records
    UNION ALL
    SELECT 'Encounter', unnest(['participant', 'type', 'reasonCode']),
           unnest([list(len(participant)), list(len(type)), list(len(reasonCode))])
    FROM encounter_records
    UNION ALL
    SELECT 'Condition', 'code.coding', list(len(code.coding)) FROM condition_records
    UNION ALL
    SELECT 'Observation', unnest(['category', 'code.coding']),
           unnest([list(len(category)), list(len(code.coding))])
    FROM observation_records
)
SELECT resource_type, path,
       len([n FOR n IN sizes IF n IS NULL]) AS missing_rows,
       len([n FOR n IN sizes IF n = 0]) AS empty_rows,
       len([n FOR n IN sizes IF n = 1]) AS single_rows,
       len([n FOR n IN sizes IF n > 1]) AS multiple_rows,
       coalesce(list_sum([n - 1 FOR n IN sizes IF n > 1]), 0)::BIGINT AS dropped_elements
FROM (SELECT * REPLACE (coalesce(sizes, []) AS sizes) FROM lengths)
