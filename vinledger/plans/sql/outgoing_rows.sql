-- What a run sends when its feed is `incoming`.
SELECT DISTINCT coalesce(COLUMNS(* EXCLUDE (extras)), ''), extras
FROM (
    SELECT s.* EXCLUDE (stage) REPLACE (
        coalesce(strftime(delivered_on, '%d/%m/%Y 12:00:00'), last_update) AS last_update,
        coalesce(strftime(delivered_on, '%d/%m/%Y'), valid_from) AS valid_from,
        coalesce(strftime(delivered_on, '%d/%m/%Y'), delivery_date) AS delivery_date,
        coalesce(strftime(delivered_on, '%d/%m/%Y'), survey_date) AS survey_date,
        CASE WHEN vehicle_type = 'VP' AND email_ok = 'Y' AND post_ok = 'Y' AND phone_ok = 'Y'
                  AND sms_ok = 'Y' AND survey_ok = 'N' THEN 'Y' ELSE survey_ok END AS survey_ok)
    FROM {{staged_rows}} s
    LEFT JOIN deliveries d ON d.vin = CASE WHEN stage <> 'resent' THEN s.vin END
    WHERE stage IN ('delivered', 'released', 'resent') AND vehicle_type <> 'VU'
)
