SELECT * REPLACE (CASE WHEN vin IN {{released_vins}} THEN 1 ELSE state END AS state)
FROM feed_ledger
UNION ALL
SELECT * EXCLUDE (stage), 0 FROM {{staged_feed}} WHERE stage = 'parked'
