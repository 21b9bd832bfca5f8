-- Per room, the history row covering 2025-06-15 with the latest start.
SELECT history_id, room_id, status, valid_from, valid_to FROM (
  SELECT *, row_number() OVER (PARTITION BY room_id ORDER BY valid_from DESC, history_id DESC) AS k
  FROM room_status_history
  WHERE valid_from <= DATE '2025-06-15' AND (valid_to IS NULL OR DATE '2025-06-15' < valid_to)
) WHERE k = 1
