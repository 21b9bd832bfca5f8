-- Guests per hotel with non-cancelled bookings, those with two or more, and the repeat share.
WITH g AS (SELECT r.hotel_id, b.client_id, count(DISTINCT b.booking_id) AS stays
           FROM bookings b JOIN (SELECT DISTINCT room_id, hotel_id FROM rooms) r ON b.room_id = r.room_id
           WHERE b.status IS NOT NULL AND b.status <> 'отменено' GROUP BY 1, 2)
SELECT hotel_id, count(*)::BIGINT AS guests, count(*) FILTER (WHERE stays >= 2)::BIGINT AS repeat_guests,
       ((20000 * count(*) FILTER (WHERE stays >= 2)::HUGEINT + count(*)) // (2 * count(*)))::DOUBLE / 100
         AS repeat_share_pct
FROM g GROUP BY hotel_id
