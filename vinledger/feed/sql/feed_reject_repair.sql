WITH mended AS (
    SELECT *, list_transform([delivery_dealer, selling_dealer, phone1, phone2], lambda v, i:
        CASE WHEN codes[i] IS NOT NULL THEN v
             WHEN NOT regexp_matches(v, '\p{Nd}') THEN ''
             WHEN regexp_full_match(v, ' *[0-9]+,[0-9][0-9]? *')
              AND (i <= 2 OR regexp_matches(v, '^ *([0-9]{7}|[0-9]{10}),'))
             THEN replace(v, ',', '.')
             WHEN i > 2 AND regexp_full_match(lower(v),
                 '[ ()-]*(([0-9][ ()-]*){7}|([0-9][ ()-]*){10})(ext\.? *[0-9]+ *)?')
             THEN translate(split_part(lower(v), 'ext', 1), ' ()-', '')
             ELSE v END) AS texts,
           list_filter(['delivery_dealer', 'selling_dealer', 'phone1', 'phone2'],
                       lambda name, i: codes[i] IS NULL) AS repaired_fields
    FROM {{coded_feed}}
    WHERE NOT readable
), incoming AS (
    SELECT * EXCLUDE (codes, readable, dealer, consent_gap, arrival_day, arrival_month, texts)
             REPLACE (texts[1] AS delivery_dealer, texts[2] AS selling_dealer,
                      texts[3] AS phone1, texts[4] AS phone2),
           struct_pack(row_id, repaired_fields) AS extras
    FROM mended
)
SELECT * EXCLUDE (extras), extras.row_id, extras.repaired_fields
FROM {{cleaned_rows}}
