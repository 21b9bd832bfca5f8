-- Overlapping pairs of blocking bookings in one room.
WITH b AS (SELECT * FROM bookings WHERE status IS NOT NULL AND status <> 'отменено')
SELECT x.booking_id AS booking_id_a, y.booking_id AS booking_id_b, x.room_id,
       max(least(x.check_out_date, y.check_out_date) - greatest(x.check_in_date, y.check_in_date))::INTEGER
         AS overlap_nights
FROM b x JOIN b y ON x.room_id = y.room_id AND x.booking_id < y.booking_id
 AND x.check_in_date < y.check_out_date AND y.check_in_date < x.check_out_date
GROUP BY 1, 2, 3
