WITH RECURSIVE identifiers AS (
    SELECT * FROM (
        SELECT buyer_id, [channel, contact] AS identifier FROM {{buyer_contacts}}
        UNION ALL
        SELECT buyer_id, ['document', doc_number, doc_type] FROM buyers
        WHERE doc_number IS NOT NULL AND doc_type IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY identifier) <= 20
), links AS (
    SELECT a.buyer_id AS here, b.buyer_id AS there
    FROM identifiers a JOIN identifiers b USING (identifier)
), reached (buyer_id, other) AS (
    SELECT buyer_id, buyer_id FROM buyers
    UNION
    SELECT buyer_id, there FROM reached JOIN links ON here = other
)
SELECT buyer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY buyer_id
