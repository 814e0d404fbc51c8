SELECT coalesce(vin, '') AS vin,
       count(*) FILTER (state = 0 AND NOT is_next) AS pending_before,
       count(*) FILTER (state = 0 AND is_next) AS pending_after,
       count(*) FILTER (state = 1 AND NOT is_next) AS released_before,
       count(*) FILTER (state = 1 AND is_next) AS released_after
FROM (
    SELECT vin, state, false AS is_next FROM feed_ledger
    UNION ALL SELECT vin, state, true FROM {{ledger_next}}
)
GROUP BY 1
HAVING (pending_before, released_before) <> (pending_after, released_after)
