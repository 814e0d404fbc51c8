-- One row for each field of each feed row.
SELECT * FROM feed_rows
UNPIVOT INCLUDE NULLS (field_value FOR field_name IN (COLUMNS(* EXCLUDE (row_id, arrived_at))))
