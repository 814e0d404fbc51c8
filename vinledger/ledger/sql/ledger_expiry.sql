WITH pending AS (
    SELECT * FROM feed_ledger WHERE state = 0
), dates AS (
    SELECT vin, try_strptime(delivery_date, '%d/%m/%Y')::DATE AS day
    FROM pending
    WHERE strftime(day, '%d/%m/%Y') = delivery_date AND year(day) > 0
    UNION ALL
    SELECT vin, delivered_on FROM deliveries
)
SELECT pending.*, 1::BIGINT AS copies, last_dated_on
FROM pending
JOIN (SELECT vin, max(day) AS last_dated_on FROM dates GROUP BY vin) USING (vin)
ANTI JOIN resend_list USING (vin)
WHERE last_dated_on < DATE '2024-05-31' - 60
