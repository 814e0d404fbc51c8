SELECT coalesce(vin, '') AS vin,
       count(*) FILTER (state = 0) AS pending_rows,
       count(*) FILTER (state = 1) AS released_rows,
       count(*) FILTER (state IS NULL) AS sent_rows
FROM (SELECT vin, state FROM {{ledger_next}} UNION ALL SELECT vin, NULL FROM {{next_feed}})
GROUP BY 1
