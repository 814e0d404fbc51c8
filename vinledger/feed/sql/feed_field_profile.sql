SELECT make_timestamp(epoch_us(arrived_at))::DATE AS arrival_day, field_name,
       count(*) AS row_count,
       count(*) FILTER (field_value IS NULL) AS null_rows,
       count(*) FILTER (regexp_full_match(field_value, ' *')) AS blank_rows,
       count(DISTINCT field_value) AS distinct_values,
       max(length(field_value))::INT AS max_length
FROM {{feed_cells}}
GROUP BY 1, 2
