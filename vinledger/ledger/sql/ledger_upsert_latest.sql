WITH target AS (
    SELECT *
    FROM (SELECT vin, state, coalesce(COLUMNS(['vehicle_type', 'delivery_date', 'survey_ok']), '')
          FROM feed_ledger WHERE vin <> '')
    QUALIFY row_number() OVER (
        PARTITION BY vin ORDER BY state, vehicle_type, delivery_date, survey_ok) = 1
), source AS (
    SELECT vin, 0 AS state, coalesce(COLUMNS(['vehicle_type', 'delivery_date', 'survey_ok']), '')
    FROM feed_rows ANTI JOIN deliveries USING (vin)
    WHERE vin <> ''
    QUALIFY row_number() OVER (PARTITION BY vin ORDER BY arrived_at DESC, row_id DESC) = 1
), updated AS (
    SELECT * FROM source SEMI JOIN (FROM target WHERE state = 0) USING (vin)
)
SELECT vin, vehicle_type, delivery_date, survey_ok, state, merge_action
FROM (
    SELECT *, 'inserted' AS merge_action FROM source ANTI JOIN target USING (vin)
    UNION ALL SELECT *, 'updated' FROM updated
    UNION ALL SELECT *, 'kept' FROM target ANTI JOIN updated USING (vin)
)
