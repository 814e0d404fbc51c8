SELECT DISTINCT coalesce(COLUMNS(*), '')
FROM (
    SELECT f.* EXCLUDE (row_id, arrived_at) REPLACE (
        coalesce(codes[1], f.delivery_dealer) AS delivery_dealer,
        coalesce(codes[2], f.selling_dealer) AS selling_dealer,
        coalesce(codes[3], f.phone1) AS phone1,
        coalesce(codes[4], f.phone2) AS phone2)
    FROM feed_rows f JOIN {{coded_feed}} c ON c.row_id = f.row_id
)
