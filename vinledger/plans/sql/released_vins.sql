-- The vins that the run of 2024-06-30 releases with a window of 30 days.
SELECT DISTINCT vin
FROM feed_ledger JOIN deliveries USING (vin)
WHERE state = 0 AND vehicle_type = 'VP'
  AND delivered_on BETWEEN DATE '2024-05-31' AND DATE '2024-06-30'
