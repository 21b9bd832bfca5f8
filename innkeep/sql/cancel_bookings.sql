-- The bookings table with the feed's cancelled ids set to cancelled.
WITH ids AS (SELECT DISTINCT booking_id FROM booking_changes WHERE op = 'update' AND status = 'отменено')
SELECT b.booking_id, b.client_id, b.room_id, b.check_in_date, b.check_out_date, b.total_price,
       CASE WHEN b.booking_id IN (SELECT booking_id FROM ids) THEN 'отменено' ELSE b.status END AS status
FROM bookings b
