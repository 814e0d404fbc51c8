WITH links (link_name, is_null, targets) AS (
    SELECT 'vehicle_buyer', doc_number IS NULL OR doc_type IS NULL,
           (SELECT count(*) FROM buyers b
            WHERE b.doc_number = v.doc_number AND b.doc_type = v.doc_type) FROM vehicles v
    UNION ALL SELECT 'vehicle_model', model_code IS NULL,
           (SELECT count(*) FROM code_lists WHERE kind = 'model' AND code = model_code) FROM vehicles
    UNION ALL SELECT 'vehicle_policy', policy_code IS NULL,
           (SELECT count(*) FROM code_lists WHERE kind = 'policy' AND code = policy_code)
           FROM vehicles
    UNION ALL SELECT 'vehicle_showroom', showroom_id IS NULL,
           (SELECT count(*) FROM showrooms s WHERE s.showroom_id = v.showroom_id) FROM vehicles v
    UNION ALL SELECT 'buyer_city', city_code IS NULL,
           (SELECT count(*) FROM code_lists WHERE kind = 'city' AND code = city_code) FROM buyers
    UNION ALL SELECT 'city_department', parent_code IS NULL,
           (SELECT count(*) FROM code_lists d WHERE d.kind = 'department' AND d.code = c.parent_code)
           FROM code_lists c WHERE kind = 'city'
    UNION ALL SELECT 'deal_vehicle', vin IS NULL,
           (SELECT count(*) FROM vehicles v WHERE v.vin = d.vin) FROM company_deals d
    UNION ALL SELECT 'deal_contact', contact_id IS NULL,
           (SELECT count(*) FROM company_contacts c WHERE c.contact_id = d.contact_id)
           FROM company_deals d
    UNION ALL SELECT 'deal_end_buyer', end_buyer_id IS NULL,
           (SELECT count(*) FROM buyers WHERE buyer_id = end_buyer_id) FROM company_deals
)
SELECT link_name, count(targets) AS source_rows, count(*) FILTER (is_null) AS null_rows,
       count(*) FILTER (NOT is_null AND targets = 0) AS orphan_rows,
       count(*) FILTER (targets > 1) AS ambiguous_rows
FROM unnest(['vehicle_buyer', 'vehicle_model', 'vehicle_policy', 'vehicle_showroom', 'buyer_city',
             'city_department', 'deal_vehicle', 'deal_contact', 'deal_end_buyer']) n(link_name)
LEFT JOIN links USING (link_name)
GROUP BY link_name
