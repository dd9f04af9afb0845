SELECT 'GOLD' AS layer, 'BUSINESS_RULE' AS failed_check, vin, model_year, ev_type,
       'EV_TYPE is not valid' AS failure_reason, TIMESTAMP '2026-06-01 00:00:00' AS quarantined_at,
       'QUARANTINED' AS status
FROM ${registrations_fact}
WHERE ev_type_short = 'PHEV' AND ev_type IS DISTINCT FROM 'Plug-in Hybrid Electric Vehicle (PHEV)'
