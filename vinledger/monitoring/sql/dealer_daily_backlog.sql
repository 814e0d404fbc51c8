WITH days AS (
    SELECT unnest(generate_series(min(arrival_day), max(arrival_day), INTERVAL 1 DAY))::DATE
        AS backlog_day
    FROM {{coded_feed}}
), vins AS (
    SELECT *, coalesce(loaded_on > arrival_day, true) AS waits FROM {{first_reports}}
)
SELECT dealer, backlog_day,
       count(*) FILTER (waits AND arrival_day = backlog_day) AS opened,
       count(*) FILTER (waits AND loaded_on = backlog_day) AS closed,
       count(*) FILTER (arrival_day <= backlog_day AND coalesce(loaded_on > backlog_day, true))
           AS open_vins
FROM (SELECT *, unnest((SELECT list(backlog_day) FROM days)) AS backlog_day FROM vins)
GROUP BY dealer, backlog_day
