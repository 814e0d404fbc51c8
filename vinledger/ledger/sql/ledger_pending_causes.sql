WITH pending AS (
    SELECT vin, count(*) AS pending_rows, count(*) FILTER (vehicle_type = 'VP') AS open_rows
    FROM feed_ledger
    WHERE state = 0 AND vin IS NOT NULL
    GROUP BY vin
)
SELECT vin, pending_rows,
       CASE WHEN count(loaded_at) = 0 THEN 'undelivered'
            WHEN open_rows = 0 THEN 'not_private'
            WHEN bool_or(delivered_on BETWEEN DATE '2024-05-31' AND DATE '2024-06-30')
            THEN 'releasable'
            WHEN bool_or(delivered_on > DATE '2024-06-30') THEN 'future'
            WHEN bool_or(delivered_on < DATE '2024-05-31') THEN 'missed_window'
            ELSE 'undated' END AS cause,
       max(delivered_on) AS last_delivered_on
FROM pending LEFT JOIN deliveries USING (vin)
GROUP BY vin, pending_rows, open_rows
