WITH RECURSIVE candidates AS (
    SELECT row_id, codes[3] AS phone, epoch_us(arrived_at) AS micros,
           row_number() OVER (PARTITION BY codes[3] ORDER BY arrived_at, row_id) AS turn
    FROM {{coded_feed}}
    WHERE vehicle_type = 'VP' AND survey_ok = 'Y' AND codes[3] <> ''
), walk (row_id, phone, turn, invite_row_id, invite_micros) AS (
    SELECT row_id, phone, turn, row_id, micros FROM candidates WHERE turn = 1
    UNION ALL
    SELECT c.row_id, c.phone, c.turn,
           CASE WHEN micros - invite_micros >= 30 * 86400000000 THEN c.row_id ELSE invite_row_id END,
           CASE WHEN micros - invite_micros >= 30 * 86400000000 THEN micros ELSE invite_micros END
    FROM walk w JOIN candidates c ON c.phone = w.phone AND c.turn = w.turn + 1
)
SELECT row_id, phone, row_id = invite_row_id AS invited, invite_row_id FROM walk
