-- Two forms one edit apart become equal when each loses at most one character.
WITH confirmed AS (SELECT DISTINCT vin FROM deliveries),
waiting AS (
    (SELECT vin FROM feed_rows UNION SELECT vin FROM feed_ledger WHERE state = 0)
    EXCEPT SELECT vin FROM confirmed
), forms AS (
    SELECT *, upper(regexp_replace(vin, '[^0-9A-Za-z]', '', 'g')) AS form
    FROM (SELECT vin, true AS waits FROM waiting UNION ALL SELECT vin, false FROM confirmed)
    WHERE length(form) BETWEEN 16 AND 18
), variants AS (
    SELECT *, unnest(list_transform(range(19), lambda i: left(form, i) || substr(form, i + 2)))
        AS variant
    FROM forms
)
SELECT DISTINCT w.vin, c.vin AS confirmed_vin, levenshtein(w.form, c.form)::INT AS distance
FROM variants w JOIN variants c USING (variant)
WHERE w.waits AND NOT c.waits AND distance <= 1
