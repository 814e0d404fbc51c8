-- Each vin's first feed row and the first load of a confirmation for it.
SELECT vin, dealer, arrived_at, arrival_day, loaded_at,
       make_timestamp(epoch_us(loaded_at))::DATE AS loaded_on
FROM {{coded_feed}}
LEFT JOIN (SELECT vin, min(loaded_at) AS loaded_at FROM deliveries GROUP BY vin) USING (vin)
WHERE vin <> ''
QUALIFY row_number() OVER (PARTITION BY vin ORDER BY arrived_at, row_id) = 1
