WITH addressed AS (SELECT * FROM vehicles)
SELECT * FROM {{addresses}}
