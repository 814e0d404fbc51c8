WITH sales AS (SELECT * FROM vehicles)
SELECT vin, report_vin, handed_over_on, vehicle_type, brand, new_or_used, dealer_code, showroom_name
FROM {{handed_over}}
