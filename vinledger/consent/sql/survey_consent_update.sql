SELECT row_id, vin, CASE WHEN consent_gap THEN 'Y' ELSE survey_ok END AS survey_ok,
       consent_gap AS changed,
       CASE WHEN vin IS NULL THEN consent_gap ELSE bool_or(consent_gap) OVER (PARTITION BY vin) END
           AS vin_changed
FROM {{coded_feed}}
