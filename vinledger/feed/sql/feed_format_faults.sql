SELECT row_id, field_name, field_value
FROM (
    SELECT *, coalesce(field_value, '') AS v FROM {{feed_cells}}
)
WHERE CASE
    WHEN field_name = 'vin' THEN NOT regexp_full_match(v, '[0-9A-HJ-NPR-Z]{17}')
    WHEN field_name = 'vehicle_type' THEN v NOT IN ('VP', 'VU')
    WHEN v = '' THEN false
    WHEN ends_with(field_name, '_ok') THEN v NOT IN ('Y', 'N')
    WHEN field_name IN ('valid_from', 'delivery_date', 'survey_date')
    THEN v IS DISTINCT FROM strftime(try_strptime(v, '%d/%m/%Y'), '%d/%m/%Y') OR v[7:10] = '0000'
    WHEN field_name = 'last_update'
    THEN v IS DISTINCT FROM strftime(try_strptime(v, '%d/%m/%Y %H:%M:%S'), '%d/%m/%Y %H:%M:%S')
         OR v[7:10] = '0000'
    END
