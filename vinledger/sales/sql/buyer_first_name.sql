SELECT buyer_id,
       CASE WHEN given IS NULL OR given = 'POR DEFINIR' OR given = family
                 OR given_is_company OR family_is_company THEN ' '
            ELSE translate(regexp_replace(first_name, '[\n\r;]', '', 'g'), ',£¥', ' ÑÑ')
       END AS first_name
FROM {{compared_names}}
