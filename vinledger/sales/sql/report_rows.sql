-- The report rows of the vehicles in `sales`.
SELECT DISTINCT doc_number, first_name, surname, email, vin, service, dealer_code, showroom_name,
       handed_over_on, reason, email_ok, post_ok, phone_ok, sms_ok, client_type, policy,
       coalesce(strftime(delivered_on, '%Y-%m-%d'), '') AS delivered_on
FROM {{survey_records}} LEFT JOIN deliveries USING (vin)
