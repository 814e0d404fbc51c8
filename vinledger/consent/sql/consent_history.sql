WITH filled AS (
    SELECT vin, arrived_at, row_id,
           list_transform([email_ok, post_ok, phone_ok, sms_ok, survey_ok],
                          lambda c: coalesce(c, '')) AS c
    FROM feed_rows
    WHERE vin <> ''
), marked AS (
    SELECT *, c IS DISTINCT FROM lag(c) OVER (PARTITION BY vin ORDER BY arrived_at, row_id) AS starts
    FROM filled
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY vin ORDER BY arrived_at, row_id)::INT AS version_no
    FROM marked
)
SELECT vin, version_no, c[1] AS email_ok, c[2] AS post_ok, c[3] AS phone_ok, c[4] AS sms_ok,
       c[5] AS survey_ok, min(arrived_at) AS started_at,
       lead(min(arrived_at)) OVER (PARTITION BY vin ORDER BY version_no) AS ended_at,
       count(*) AS row_count
FROM numbered
GROUP BY vin, version_no, c
