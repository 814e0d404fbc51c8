SELECT stage, count(vin) AS row_count, count(DISTINCT vin) AS vin_count
FROM unnest(['read', 'rejected', 'delivered', 'parked', 'released', 'resent', 'public']) s(stage)
LEFT JOIN (
    SELECT stage, vin FROM {{staged_feed}}
    UNION ALL SELECT 'read', coalesce(vin, '') FROM feed_rows
    UNION ALL SELECT 'rejected', coalesce(vin, '') FROM {{coded_feed}} WHERE NOT readable
) USING (stage)
GROUP BY stage
