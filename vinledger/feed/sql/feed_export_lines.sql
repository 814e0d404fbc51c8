SELECT DISTINCT array_to_string(list_transform(
    [vin, vehicle_type, last_update, valid_from, delivery_date, delivery_dealer, selling_dealer,
     phone1, phone2, email_ok, post_ok, phone_ok, sms_ok, survey_ok, survey_date, remarks],
    lambda v: CASE WHEN regexp_matches(v, '[;"\r\n]') THEN '"' || replace(v, '"', '""') || '"'
                   ELSE coalesce(v, '') END), ';') AS record_text
FROM feed_rows
WHERE vehicle_type IS DISTINCT FROM 'VU'
