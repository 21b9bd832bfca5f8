-- Rooms with several current history rows or rows sharing a day.
WITH h AS (SELECT *, coalesce(valid_to, DATE '9999-12-31') AS e FROM room_status_history
           WHERE valid_to IS NULL OR valid_to > valid_from)
SELECT DISTINCT x.room_id, x.history_id, 'overlap' AS rule FROM h x JOIN h y
  ON x.room_id = y.room_id AND x.history_id <> y.history_id AND x.valid_from < y.e AND y.valid_from < x.e
UNION
SELECT room_id, history_id, 'open_rows' FROM room_status_history
WHERE valid_to IS NULL AND room_id IN (SELECT room_id FROM room_status_history WHERE valid_to IS NULL
                                       GROUP BY room_id HAVING count(*) > 1)
