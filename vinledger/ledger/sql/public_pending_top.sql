SELECT vin, count(*) AS pending_rows
FROM feed_ledger SEMI JOIN deliveries USING (vin) ANTI JOIN {{released_vins}} USING (vin)
WHERE state = 0 AND vehicle_type <> 'VP'
GROUP BY vin
ORDER BY vin
LIMIT 500
