-- One row per silver registration and broken rule.
SELECT unnest(list_filter([
           if(vin IS NULL, 'NULL_VIN_SILVER', NULL),
           if(state IS NULL, 'NULL_STATE_SILVER', NULL),
           if(model_year NOT BETWEEN 1900 AND 2030, 'RANGE_MODEL_YEAR', NULL),
           if(electric_range NOT BETWEEN 0 AND 1000, 'RANGE_ELECTRIC_RANGE', NULL)
       ], lambda name: name IS NOT NULL)) AS failed_check,
       vin, model_year, state, electric_range,
       TIMESTAMP '2026-06-01 00:00:00' AS quarantined_at, 'QUARANTINED' AS status
FROM ${registrations_silver}
