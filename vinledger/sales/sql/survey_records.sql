-- The full survey records of the vehicles in `sales`.
WITH addressed AS (SELECT * FROM {{passing_sales}} SEMI JOIN {{survey_models}} USING (model_code))
SELECT DISTINCT v.doc_number, f.first_name, coalesce(s.surname, '') AS surname, a.email,
       report_vin AS vin, service, coalesce(dealer_code, '') AS dealer_code,
       coalesce(showroom_name, '') AS showroom_name,
       coalesce(handed_over_on, DATE '1900-01-01') AS handed_over_on,
       coalesce(reason, '') AS reason, consent_text AS email_ok, consent_text AS post_ok,
       consent_text AS phone_ok, consent_text AS sms_ok, client_type,
       coalesce(p.label, '') AS policy, v.doc_type, person_type, segment, order_type, staff_flag,
       n.landline, n.mobile, n.mobile_dial, brand, survey_model, vehicle_type, new_or_used,
       CASE WHEN p.label ILIKE '%proximidad%' OR segment = 'Independent' THEN 'N' ELSE 'Y' END
           AS fleet_flag,
       'SPA' AS language, 'THERM' AS fuel_type
FROM {{handed_over}} v
JOIN {{addresses}} a ON a.vin = v.vin
JOIN {{survey_models}} m ON m.model_code = v.model_code
JOIN buyers b ON b.doc_number = v.doc_number AND b.doc_type = v.doc_type
JOIN {{placed_cities}} city ON city.city_code = b.city_code
JOIN {{buyer_first_name}} f ON f.buyer_id = b.buyer_id
JOIN {{buyer_surname}} s ON s.buyer_id = b.buyer_id
JOIN {{buyer_classification}} c ON c.buyer_id = b.buyer_id
JOIN {{buyer_phone_select}} n ON n.buyer_id = b.buyer_id
LEFT JOIN code_lists p ON p.kind = 'policy' AND p.code = v.policy_code
WHERE NOT EXISTS (FROM excluded_vins x WHERE x.vin = v.vin)
