SELECT l.* EXCLUDE (state), delivered_on, count(*) AS copies
FROM feed_ledger l JOIN deliveries d ON d.vin = l.vin
WHERE state = 0 AND vehicle_type = 'VP'
  AND delivered_on BETWEEN DATE '2024-05-31' AND DATE '2024-06-30'
GROUP BY ALL
