SELECT coalesce(department_code, '') AS department_code, max(department) AS department,
       count(*) AS buyer_count,
       count(*) FILTER (consent = 1) AS consenting,
       count(*) FILTER (has_email) AS with_email,
       count(*) FILTER (has_mobile) AS with_mobile,
       count(*) FILTER (consent = 1 AND (has_email OR has_mobile)) AS reachable,
       reachable / buyer_count AS reachable_share
FROM (
    SELECT *, email LIKE '%@%' AS has_email,
           len(regexp_extract_all(mobile, '[0-9]')) = 10 AS has_mobile
    FROM buyers SEMI JOIN (FROM vehicles WHERE sold_on IS NOT NULL) USING (doc_number, doc_type)
)
LEFT JOIN {{placed_cities}} USING (city_code)
GROUP BY 1
