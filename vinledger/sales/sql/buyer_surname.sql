SELECT buyer_id,
       CASE WHEN given = 'POR DEFINIR' THEN ' '
            WHEN family IS NULL OR given_is_company THEN first_name
            WHEN length(given) > length(family) AND contains(given, family)
            THEN replace(regexp_replace(first_name, '[\n\r;"]', '', 'g'), '£', 'Ñ')
            ELSE translate(regexp_replace(surname, '[\n\r;"]', '', 'g'), ',£¥', ' ÑÑ')
       END AS surname
FROM {{compared_names}}
