WITH fields AS (
    SELECT vin, field_name, count(*) AS survey_rows, count(DISTINCT field_value) AS variants,
           list_position(['vehicle_type', 'last_update', 'valid_from', 'delivery_date',
                          'delivery_dealer', 'selling_dealer', 'phone1', 'phone2', 'email_ok',
                          'post_ok', 'phone_ok', 'sms_ok', 'survey_ok', 'survey_date', 'remarks'],
                         field_name) AS place
    FROM (SELECT * FROM {{next_feed}} WHERE survey_ok = 'Y')
    UNPIVOT (field_value FOR field_name IN (COLUMNS(* EXCLUDE (vin))))
    GROUP BY vin, field_name
)
SELECT vin, survey_rows, list(field_name ORDER BY place) AS differing_fields
FROM fields
WHERE variants > 1
GROUP BY vin, survey_rows
