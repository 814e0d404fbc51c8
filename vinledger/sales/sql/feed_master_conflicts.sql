WITH master AS (
    SELECT vin,
           count(*) FILTER (upper(rtrim(service, ' ')) = 'PAR') AS private,
           count(*) FILTER (upper(rtrim(service, ' ')) = 'PUB') AS public,
           count(*) FILTER (consent = 0) AS refusing,
           count(*) FILTER (consent = 1) AS allowing
    FROM vehicles LEFT JOIN buyers USING (doc_number, doc_type)
    GROUP BY vin
), compared AS (
    SELECT *, len(list_filter([email_ok, post_ok, phone_ok, sms_ok], lambda c: c = 'Y')) AS yes,
           len(list_filter([email_ok, post_ok, phone_ok, sms_ok], lambda c: c = 'N')) AS nos
    FROM feed_rows JOIN master USING (vin)
)
SELECT row_id, 'public_sent_as_private' AS conflict, vin FROM compared
WHERE vehicle_type = 'VP' AND public > 0 AND private = 0
UNION ALL
SELECT row_id, 'private_sent_as_public', vin FROM compared
WHERE vehicle_type = 'VU' AND private > 0 AND public = 0
UNION ALL
SELECT row_id, 'consent_refused', vin FROM compared WHERE yes > 0 AND refusing > 0 AND allowing = 0
UNION ALL
SELECT row_id, 'consent_lost', vin FROM compared WHERE nos = 4 AND allowing > 0 AND refusing = 0
