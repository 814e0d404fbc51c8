SELECT f.* EXCLUDE (arrived_at),
       list_filter(['delivery_dealer', 'selling_dealer', 'phone1', 'phone2'],
                   lambda name, i: codes[i] IS NULL) AS bad_fields
FROM feed_rows f JOIN {{coded_feed}} c ON c.row_id = f.row_id
WHERE NOT readable
