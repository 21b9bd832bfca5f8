-- For each requested stay of the feed, whether no blocking booking overlaps it.
WITH req AS (SELECT DISTINCT seq, room_id, check_in_date, check_out_date FROM booking_changes WHERE op = 'insert')
SELECT q.seq, q.room_id, q.check_in_date, q.check_out_date,
       NOT EXISTS (SELECT 1 FROM bookings b WHERE b.room_id = q.room_id
                   AND b.status IS NOT NULL AND b.status <> 'отменено'
                   AND b.check_in_date < q.check_out_date AND b.check_out_date > q.check_in_date) AS available
FROM req q
