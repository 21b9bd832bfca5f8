-- Confirmed bookings per calendar month of check-in, years pooled.
SELECT month(b.check_in_date)::INTEGER AS month, count(*)::BIGINT AS bookings_count
FROM bookings b JOIN rooms r ON b.room_id = r.room_id JOIN hotels h ON r.hotel_id = h.hotel_id
WHERE b.status = 'подтверждено' GROUP BY 1
