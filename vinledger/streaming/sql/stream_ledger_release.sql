SELECT vin, loaded_at AS released_at, delivered_on, released_rows
FROM deliveries
JOIN (SELECT vin, count(*) AS released_rows FROM feed_ledger
      WHERE state = 0 AND vehicle_type = 'VP' GROUP BY vin) USING (vin)
WHERE make_timestamp(epoch_us(loaded_at))::DATE - delivered_on BETWEEN 0 AND 30
QUALIFY row_number() OVER (PARTITION BY vin ORDER BY loaded_at, delivered_on) = 1
