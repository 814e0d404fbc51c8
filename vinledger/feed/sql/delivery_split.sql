SELECT row_id, vin, EXISTS (FROM deliveries d WHERE d.vin = f.vin) AS delivered FROM feed_rows f
