-- The rows of `incoming` and of the ledger, once for each stage of the run that takes them.
WITH feed AS {{cleaned_rows}},
pending AS (SELECT * EXCLUDE (state), []::VARCHAR[] AS extras FROM feed_ledger WHERE state = 0),
released AS {{released_vins}},
parked AS (SELECT * FROM feed ANTI JOIN deliveries USING (vin))
SELECT 'delivered' AS stage, * FROM feed SEMI JOIN deliveries USING (vin)
UNION ALL
SELECT 'parked', * FROM parked
UNION ALL
SELECT 'released', * FROM pending SEMI JOIN released USING (vin) WHERE vehicle_type = 'VP'
UNION ALL
SELECT 'resent', *
FROM (FROM pending UNION ALL FROM parked)
SEMI JOIN resend_list USING (vin) ANTI JOIN released USING (vin)
WHERE vehicle_type = 'VP'
UNION ALL
SELECT 'public', *
FROM pending SEMI JOIN deliveries USING (vin) ANTI JOIN released USING (vin)
WHERE vehicle_type <> 'VP'
