-- The rows of `sales` with the attributes that depend on their handover.
SELECT v.*, regexp_replace(vin, '[\n\r;"]', '', 'g') AS report_vin,
       make_timestamp(epoch_us(handed_over_at))::DATE AS handed_over_on,
       CASE upper(rtrim(service, ' ')) WHEN 'PAR' THEN 'VP' WHEN 'PUB' THEN 'VU' ELSE ' ' END
           AS vehicle_type,
       'REN' AS brand, 'VN' AS new_or_used, coalesce(dealer_code, ' ') AS dealer_code, showroom_name
FROM sales v LEFT JOIN showrooms s ON s.showroom_id = v.showroom_id
WHERE handed_over_at IS NOT NULL
UNION ALL
SELECT v.*, ' ', NULL, NULL, ' ', ' ', dealer_code, 'no value'
FROM sales v LEFT JOIN showrooms s ON s.showroom_id = v.showroom_id
WHERE handed_over_at IS NULL
