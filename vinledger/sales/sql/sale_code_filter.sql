WITH sales AS (SELECT * FROM vehicles)
SELECT vin, sale_code, sold_on FROM {{passing_sales}}
