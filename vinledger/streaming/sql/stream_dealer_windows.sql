SELECT dealer, to_timestamp(epoch(arrival_day - back)) AS window_start, count(*) AS row_count,
       count(*) FILTER (NOT EXISTS (FROM deliveries d WHERE d.vin = f.vin)) AS unconfirmed_rows,
       count(*) FILTER (consent_gap) AS consent_gap_rows
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS back FROM {{coded_feed}}) f
GROUP BY 1, 2
