WITH incoming AS (
    SELECT * FROM (FROM feed_ledger WHERE state = 0 UNION ALL BY NAME FROM feed_rows)
    ANTI JOIN deliveries USING (vin)
), aged AS (
    SELECT *, try_strptime(delivery_date, '%d/%m/%Y')::DATE AS stated,
           CASE WHEN strftime(stated, '%d/%m/%Y') = delivery_date AND year(stated) > 0
                THEN DATE '2024-06-30' - stated END AS days
    FROM {{coded_rows}}
)
SELECT dealer,
       CASE WHEN days > 180 THEN '181+' WHEN days > 90 THEN '91-180' WHEN days > 30 THEN '31-90'
            WHEN days >= 0 THEN '0-30' WHEN days < 0 THEN 'future' ELSE 'unknown' END AS age_band,
       count(*) AS pending_rows, count(DISTINCT nullif(vin, '')) AS pending_vins,
       count(*) / sum(count(*)) OVER (PARTITION BY dealer) AS dealer_share
FROM aged
GROUP BY 1, 2
