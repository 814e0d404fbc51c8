SELECT DISTINCT vin, buyer_id,
       CASE WHEN p.label ILIKE '%proximidad%' OR person_type = 2 OR classed_as_company THEN 'N'
            ELSE 'Y' END AS fleet_flag
FROM vehicles
JOIN {{compared_names}} USING (doc_number, doc_type)
LEFT JOIN code_lists p ON p.kind = 'policy' AND p.code = policy_code
WHERE vin IS NOT NULL
