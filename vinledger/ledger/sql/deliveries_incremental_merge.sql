SELECT vin,
       first(delivered_on ORDER BY loaded_at DESC, delivered_on DESC)
           FILTER (delivered_on IS NOT NULL) AS delivered_on,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(*) AS confirmations
FROM deliveries
WHERE vin IS NOT NULL
GROUP BY vin
