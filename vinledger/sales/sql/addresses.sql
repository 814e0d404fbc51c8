-- The addresses of the vehicles in `addressed`, which the enclosing statement defines.
WITH people AS (
    SELECT *, replace(regexp_replace(email, '[\n\r;"]', '', 'g'), ',', ' ') AS tidy FROM buyers
), contacts AS (
    SELECT *, replace(regexp_replace(email, '[\n\r;"]', '', 'g'), ',', ' ') AS tidy
    FROM company_contacts
), owners AS (
    SELECT vin, tidy, coalesce(trim(email, ' '), '') = '' AS gave_none
    FROM addressed JOIN people USING (doc_number, doc_type)
    WHERE vin IS NOT NULL
), candidates AS (
    SELECT vin, tidy, 'own' AS origin FROM owners WHERE NOT gave_none
    UNION
    SELECT vin, contacts.tidy, 'contact'
    FROM owners LEFT JOIN company_deals USING (vin) LEFT JOIN contacts USING (contact_id)
    WHERE gave_none
), end_buyers AS (
    SELECT vin, tidy FROM company_deals JOIN people ON buyer_id = end_buyer_id
), replaced AS (
    SELECT * FROM candidates WHERE trim(tidy, ' ') <> ''
    UNION
    SELECT vin, e.tidy, 'end_buyer'
    FROM candidates c LEFT JOIN end_buyers e USING (vin)
    WHERE coalesce(trim(c.tidy, ' '), '') = ''
)
SELECT vin, tidy AS email, origin FROM replaced WHERE trim(tidy, ' ') <> ''
UNION
SELECT vin, 'casaatipico@notiene.com', 'placeholder'
FROM replaced
WHERE coalesce(trim(tidy, ' '), '') = ''
