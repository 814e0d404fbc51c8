SELECT date_trunc('week', arrival_day)::DATE AS cohort_week, after_days, count(*) AS observed_vins,
       count(*) FILTER (loaded_on <= arrival_day + after_days) AS confirmed_vins,
       confirmed_vins / observed_vins AS confirmed_share
FROM (SELECT *, unnest([0, 3, 7, 14, 30]) AS after_days FROM {{first_reports}})
WHERE arrival_day + after_days <= DATE '2024-06-30'
GROUP BY 1, 2
