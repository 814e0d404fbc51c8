-- feed_rows with codes, and with the UTC day and month of arrival.
WITH incoming AS (SELECT * FROM feed_rows)
SELECT *, make_timestamp(epoch_us(arrived_at))::DATE AS arrival_day,
       strftime(make_timestamp(epoch_us(arrived_at)), '%Y-%m') AS arrival_month
FROM {{coded_rows}}
