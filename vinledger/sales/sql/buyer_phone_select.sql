SELECT *, CASE WHEN mobile <> ' ' THEN '+57 ' || mobile ELSE ' ' END AS mobile_dial
FROM (
    SELECT buyer_id,
           CASE WHEN length(t) <> 7 AND length(c) = 7 THEN c
                WHEN length(t) = 10 OR (t IS NULL AND length(c) <> 7) THEN ' '
                ELSE t END AS landline,
           CASE WHEN length(t) = 10 AND length(c) <> 10 THEN t
                WHEN length(c) = 7 THEN ' '
                ELSE c END AS mobile
    FROM (
        SELECT buyer_id, nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS t,
               nullif(regexp_replace(mobile, '[^0-9]', '', 'g')[:10], '') AS c
        FROM buyers
    )
)
