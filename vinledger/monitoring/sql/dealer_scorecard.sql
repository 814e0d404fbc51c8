SELECT coalesce(f.dealer, 'all') AS dealer, coalesce(f.arrival_month, 'all') AS arrival_month,
       count(*) AS row_count, count(DISTINCT nullif(vin, '')) AS vins,
       count(*) FILTER (NOT readable) AS rejected_rows,
       count(*) FILTER (readable AND vin IN (SELECT vin FROM deliveries)) AS delivered_rows,
       count(*) FILTER (readable AND vehicle_type = 'VU') AS public_rows,
       count(*) FILTER (readable AND consent_gap) AS consent_gap_rows,
       avg(coalesce(vin IN (SELECT vin FROM deliveries), false)::INT) FILTER (readable)
           AS delivered_share
FROM {{coded_feed}} f
GROUP BY ROLLUP (f.dealer, f.arrival_month)
HAVING count(*) > 0
