SELECT vin, row_id, arrived_at,
       coalesce(vehicle_type IS DISTINCT FROM 'VU' AND survey_ok = 'Y', false) OR consent_gap
           AS eligible,
       count(*) OVER (PARTITION BY vin) AS rows_seen
FROM {{coded_feed}}
WHERE vin <> ''
QUALIFY row_number() OVER (PARTITION BY vin ORDER BY arrived_at DESC, row_id DESC) = 1
