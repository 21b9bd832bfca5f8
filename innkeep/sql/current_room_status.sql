-- Per room, the current history row with the latest start and the number of current rows.
SELECT room_id, arg_max(history_id, (valid_from, history_id)) AS history_id,
       arg_max(status, (valid_from, history_id)) AS status, max(valid_from) AS valid_from,
       count(*)::BIGINT AS open_rows
FROM room_status_history WHERE valid_to IS NULL GROUP BY room_id
