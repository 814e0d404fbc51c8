-- The readable rows of `incoming`, with codes in place of numbers and '' in place of null.
SELECT coalesce(vin, '') AS vin, coalesce(vehicle_type, '') AS vehicle_type,
       coalesce(last_update, '') AS last_update, coalesce(valid_from, '') AS valid_from,
       coalesce(delivery_date, '') AS delivery_date,
       codes[1] AS delivery_dealer, codes[2] AS selling_dealer,
       codes[3] AS phone1, codes[4] AS phone2,
       coalesce(email_ok, '') AS email_ok, coalesce(post_ok, '') AS post_ok,
       coalesce(phone_ok, '') AS phone_ok, coalesce(sms_ok, '') AS sms_ok,
       coalesce(survey_ok, '') AS survey_ok, coalesce(survey_date, '') AS survey_date,
       coalesce(remarks, '') AS remarks, extras
FROM {{coded_rows}}
WHERE readable
