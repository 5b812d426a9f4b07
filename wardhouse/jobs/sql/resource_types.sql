SELECT unnest(['Patient', 'Encounter', 'Condition', 'Observation']) AS resource_type
