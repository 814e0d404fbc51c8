WITH names AS (
    SELECT buyer_id, city_code, regexp_replace(phone, '[^0-9]', '', 'g') AS landline,
           regexp_replace(upper(strip_accents(translate(concat(first_name, surname), '£¥', 'NN'))),
                          '[^A-Z]', '', 'g') AS form
    FROM buyers
    WHERE length(form) >= 8 AND form NOT LIKE 'PORDEFINIR%' AND length(landline) >= 7
)
SELECT a.buyer_id, b.buyer_id AS other_buyer_id, levenshtein(a.form, b.form)::INT AS distance
FROM names a JOIN names b USING (city_code, landline)
WHERE a.buyer_id < b.buyer_id AND distance <= 2
