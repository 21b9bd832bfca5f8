-- Bookings of any status per guest.
SELECT g.client_id, (SELECT count(*) FROM bookings b WHERE b.client_id = g.client_id)::INTEGER AS booking_count
FROM guests g
