WITH requests AS (SELECT vin, count(*) AS requests FROM resend_list WHERE vin IS NOT NULL GROUP BY vin),
counted AS (
    SELECT vin, requests, count(state) AS parked, count(*) FILTER (state = 0) AS pending,
           count(*) FILTER (state = 0 AND vehicle_type = 'VP') AS open_rows
    FROM requests LEFT JOIN feed_ledger USING (vin)
    GROUP BY vin, requests
)
SELECT vin, requests,
       CASE WHEN parked = 0 THEN 'not_parked'
            WHEN pending = 0 THEN 'already_released'
            WHEN open_rows = 0 THEN 'not_private'
            WHEN released THEN 'released_now'
            ELSE 'resent' END AS outcome,
       CASE WHEN outcome = 'resent' THEN open_rows ELSE 0 END AS resent_rows
FROM counted LEFT JOIN (SELECT vin, true AS released FROM {{released_vins}}) USING (vin)
