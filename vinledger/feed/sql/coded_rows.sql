-- The rows of `incoming`, which the enclosing statement defines, with the codes of their four
-- code fields: '' if missing, null if unreadable.
SELECT *, list_count(codes) = 4 AS readable, coalesce(codes[1], '') AS dealer,
       coalesce(vehicle_type = 'VP' AND email_ok = 'Y' AND post_ok = 'Y' AND phone_ok = 'Y'
                AND sms_ok = 'Y' AND survey_ok = 'N', false) AS consent_gap
FROM (
    SELECT *, list_transform([delivery_dealer, selling_dealer, phone1, phone2], lambda v:
        CASE WHEN coalesce(v, '') = '' THEN ''
             WHEN regexp_full_match(v, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             THEN trunc(TRY_CAST(trim(v, ' ') AS DECIMAL(38, 20)))::BIGINT::VARCHAR END) AS codes
    FROM incoming
)
