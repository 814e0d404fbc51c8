-- A breadth-first search backwards from all buyers who have an address.
WITH RECURSIVE steps AS (
    SELECT DISTINCT a.buyer_id AS here, b.buyer_id AS there
    FROM buyers a
    JOIN vehicles v ON v.doc_number = a.doc_number AND v.doc_type = a.doc_type
    JOIN company_deals d ON d.vin = v.vin
    JOIN buyers b ON b.buyer_id = d.end_buyer_id
    WHERE a.buyer_id <> b.buyer_id AND coalesce(a.email, '') NOT LIKE '%@%'
), nearest (buyer_id, hops, target) USING KEY (buyer_id) AS (
    SELECT buyer_id, 0, buyer_id FROM buyers WHERE email LIKE '%@%'
    UNION ALL
    SELECT here, min(hops) + 1, min(target)
    FROM steps JOIN nearest ON buyer_id = there
    WHERE here NOT IN (SELECT buyer_id FROM recurring.nearest)
    GROUP BY here
)
SELECT here AS buyer_id, hops, target AS reached_buyer_id, email
FROM (SELECT DISTINCT here FROM steps)
LEFT JOIN nearest n ON n.buyer_id = here
LEFT JOIN buyers b ON b.buyer_id = target
