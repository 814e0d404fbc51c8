SELECT vin, dealer_code, max(delivered_on) AS delivered_on
FROM deliveries
JOIN vehicles USING (vin)
LEFT JOIN showrooms USING (showroom_id)
ANTI JOIN feed_rows USING (vin)
ANTI JOIN feed_ledger USING (vin)
WHERE delivered_on BETWEEN DATE '2024-05-31' AND DATE '2024-06-30'
  AND sold_on IS NOT NULL AND upper(rtrim(service, ' ')) = 'PAR'
GROUP BY vin, dealer_code
