SELECT *, count(*) AS copies
FROM (SELECT coalesce(COLUMNS(* EXCLUDE (state)), ''), state FROM feed_ledger)
GROUP BY ALL
