SELECT vin, min(arrived_at) + INTERVAL 336 HOUR AS due_at, min(loaded_at) AS confirmed_at
FROM feed_rows LEFT JOIN deliveries USING (vin)
WHERE vin <> '' AND vehicle_type = 'VP'
GROUP BY vin
HAVING due_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' AND coalesce(confirmed_at > due_at, true)
