SELECT buyer_id,
       CASE WHEN classed_as_company THEN 'Empresa'
            WHEN person_type = 1 THEN 'Persona Natural'
            WHEN person_type = 2 THEN 'Persona Juridica'
            ELSE ' ' END AS client_type,
       CASE WHEN client_type IN ('Empresa', 'Persona Juridica') THEN 'Independent' ELSE ' ' END
           AS segment,
       CASE WHEN person_type = 1 THEN 'Persona fisica' ELSE ' ' END AS order_type,
       CASE WHEN person_type = 1 THEN 'N' ELSE ' ' END AS staff_flag,
       CASE consent WHEN 0 THEN 'N' WHEN 1 THEN 'Y' ELSE 'no value' END AS consent_text
FROM {{compared_names}}
