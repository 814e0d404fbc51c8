SELECT DISTINCT row_id, loaded_at, delivered_on, vin,
       trunc((epoch_us(loaded_at) - epoch_us(arrived_at)) / 1e6)::BIGINT AS wait_seconds
FROM feed_rows JOIN deliveries USING (vin)
WHERE delivered_on IS NOT NULL
  AND loaded_at BETWEEN arrived_at - INTERVAL 168 HOUR AND arrived_at + INTERVAL 720 HOUR
