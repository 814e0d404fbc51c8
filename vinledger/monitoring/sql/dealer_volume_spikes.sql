WITH days AS (SELECT dealer, arrival_day, count(*) AS row_count FROM {{coded_feed}} GROUP BY ALL)
SELECT d.dealer, d.arrival_day, d.row_count, coalesce(sum(b.row_count), 0) / 28 AS usual_rows
FROM days d
LEFT JOIN days b ON b.dealer = d.dealer AND d.arrival_day - b.arrival_day BETWEEN 1 AND 28
WHERE d.arrival_day >= (SELECT min(arrival_day) + 28 FROM days)
GROUP BY 1, 2, 3
HAVING d.row_count >= 3 AND 28 * d.row_count > 3 * coalesce(sum(b.row_count), 0)
