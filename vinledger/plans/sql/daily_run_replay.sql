WITH coded AS {{coded_feed}},
days AS (SELECT DISTINCT arrival_day AS run_day FROM coded),
loads AS (SELECT *, make_timestamp(epoch_us(loaded_at))::DATE AS loaded_on FROM deliveries),
feed AS (
    SELECT coalesce(vin, '') AS vin, vehicle_type, arrival_day,
           EXISTS (FROM loads d WHERE d.vin = coalesce(f.vin, '') AND loaded_on <= arrival_day)
               AS passed
    FROM coded f
    WHERE readable
),
waiting AS (
    SELECT vin, vehicle_type, DATE '0001-01-01' AS since FROM feed_ledger WHERE state = 0
    UNION ALL SELECT vin, vehicle_type, arrival_day FROM feed WHERE NOT passed
),
releases AS (
    SELECT vin, min(run_day) AS released_on
    FROM waiting JOIN loads USING (vin)
    JOIN days ON run_day >= greatest(since, loaded_on)
             AND run_day BETWEEN delivered_on AND delivered_on + 30
    WHERE vehicle_type = 'VP'
    GROUP BY vin
),
spells AS (SELECT since, released_on FROM waiting LEFT JOIN releases USING (vin))
SELECT run_day,
       (SELECT count(*) FROM feed WHERE arrival_day = run_day AND passed) AS passed_rows,
       (SELECT count(*) FROM feed WHERE arrival_day = run_day AND NOT passed) AS parked_rows,
       (SELECT count(*) FROM releases WHERE released_on = run_day) AS released_vins,
       (SELECT count(*) FROM spells
        WHERE since <= run_day AND coalesce(released_on > run_day, true)) AS pending_rows
FROM days
