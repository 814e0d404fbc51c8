SELECT row_id, vin, fate, consent_gap AND fate LIKE '%sent' AS consent_turned_on
FROM (
    SELECT *,
           CASE WHEN NOT readable THEN 'quarantined'
                WHEN vin IN (SELECT vin FROM deliveries)
                THEN CASE vehicle_type WHEN 'VU' THEN 'withheld_as_public' ELSE 'sent' END
                WHEN vehicle_type = 'VP' AND vin IN (SELECT vin FROM resend_list)
                THEN 'parked_and_resent'
                ELSE 'parked' END AS fate
    FROM (SELECT * REPLACE (coalesce(vin, '') AS vin) FROM {{coded_feed}})
)
