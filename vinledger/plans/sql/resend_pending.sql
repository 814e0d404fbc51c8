SELECT *, count(*) AS copies
FROM (SELECT coalesce(COLUMNS(* EXCLUDE (stage)), '') FROM {{staged_feed}} WHERE stage = 'resent')
GROUP BY ALL
