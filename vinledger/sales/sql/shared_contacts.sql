SELECT channel, contact, count(DISTINCT (doc_number, doc_type)) AS documents,
       count(DISTINCT buyer_id) AS registrations, count(DISTINCT vin) AS vins
FROM {{buyer_contacts}} LEFT JOIN vehicles USING (doc_number, doc_type)
WHERE doc_number IS NOT NULL AND doc_type IS NOT NULL
GROUP BY channel, contact
HAVING documents >= 5
