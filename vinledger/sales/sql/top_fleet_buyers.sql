SELECT dealer_code,
       row_number() OVER (PARTITION BY dealer_code ORDER BY vins DESC, doc_number, doc_type)::INT
           AS place,
       doc_number, doc_type, vins, vins / sum(vins) OVER (PARTITION BY dealer_code) AS dealer_share
FROM (
    SELECT dealer_code, doc_number, doc_type, count(DISTINCT vin) AS vins
    FROM vehicles JOIN showrooms USING (showroom_id)
    WHERE COLUMNS(['vin', 'doc_number', 'doc_type', 'sold_on', 'dealer_code']) IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
