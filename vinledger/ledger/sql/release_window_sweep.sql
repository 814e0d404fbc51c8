WITH open_vins AS (
    SELECT vin, count(*) AS open_rows FROM feed_ledger
    WHERE state = 0 AND vehicle_type = 'VP'
    GROUP BY vin
), dated AS (
    SELECT vin, open_rows, list(DATE '2024-06-30' - delivered_on) AS ages
    FROM open_vins JOIN deliveries USING (vin)
    WHERE delivered_on IS NOT NULL
    GROUP BY vin, open_rows
), aged AS (
    SELECT open_rows, list_min(ages) AS youngest,
           list_min(list_filter(ages, lambda age: age >= 0)) AS youngest_past
    FROM dated
)
SELECT window_days,
       (SELECT count(*) FROM aged WHERE youngest_past <= window_days) AS released_vins,
       (SELECT coalesce(sum(open_rows), 0)::BIGINT FROM aged WHERE youngest_past <= window_days)
           AS released_rows,
       (SELECT count(*) FROM aged WHERE youngest > window_days) AS stranded_vins
FROM unnest([0, 7, 15, 30, 60, 90, 180, 365]) w(window_days)
