SELECT vin, count(*) AS confirmations, count(DISTINCT delivered_on) AS date_count,
       min(delivered_on) AS first_date, max(delivered_on) AS last_date,
       max(gap)::INT AS largest_gap_days,
       (SELECT count(*) FROM feed_rows f WHERE f.vin = d.vin) AS feed_row_count
FROM (
    SELECT *, lead(delivered_on) OVER (PARTITION BY vin ORDER BY delivered_on) - delivered_on AS gap
    FROM deliveries
    WHERE vin IS NOT NULL
) d
GROUP BY vin
HAVING date_count >= 2
