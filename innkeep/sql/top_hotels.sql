-- The five most-booked hotels, ties to the lower hotel_id.
SELECT h.name AS hotel_name, count(*)::BIGINT AS bookings_count
FROM bookings b JOIN rooms r ON b.room_id = r.room_id JOIN hotels h ON r.hotel_id = h.hotel_id
GROUP BY h.hotel_id, h.name
ORDER BY bookings_count DESC, h.hotel_id
LIMIT 5
