-- Each buyer's address and mobile in the form in which they are compared.
SELECT buyer_id, doc_number, doc_type, 'email' AS channel,
       lower(regexp_replace(email, '[ \n\r;"]', '', 'g')) AS contact
FROM buyers WHERE email LIKE '%@%'
UNION ALL
SELECT buyer_id, doc_number, doc_type, 'mobile', regexp_replace(mobile, '[^0-9]', '', 'g') AS contact
FROM buyers WHERE length(contact) = 10
