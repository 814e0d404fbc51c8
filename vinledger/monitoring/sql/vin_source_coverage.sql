SELECT EXISTS (FROM feed_rows t WHERE t.vin = v.vin) AS in_feed,
       EXISTS (FROM feed_ledger t WHERE t.vin = v.vin) AS in_ledger,
       EXISTS (FROM deliveries t WHERE t.vin = v.vin) AS in_deliveries,
       EXISTS (FROM vehicles t WHERE t.vin = v.vin) AS in_vehicles,
       count(*) AS vins
FROM (
    SELECT vin FROM feed_rows UNION SELECT vin FROM feed_ledger
    UNION SELECT vin FROM deliveries UNION SELECT vin FROM vehicles
) v
WHERE vin <> ''
GROUP BY 1, 2, 3, 4
