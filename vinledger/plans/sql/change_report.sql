WITH statuses AS {{vin_status}},
sales AS (SELECT * FROM vehicles SEMI JOIN statuses USING (vin)),
changed AS (
    SELECT vin FROM {{staged_feed}}
    WHERE stage IN ('delivered', 'released', 'resent') AND vehicle_type = 'VP' AND survey_ok = 'N'
      AND email_ok = 'Y' AND post_ok = 'Y' AND phone_ok = 'Y' AND sms_ok = 'Y'
)
SELECT DISTINCT r.*, status,
       CASE WHEN r.vin IN (FROM changed) THEN 'Si' ELSE 'No' END AS consent_changed
FROM {{report_rows}} r LEFT JOIN statuses s ON s.vin = r.vin
