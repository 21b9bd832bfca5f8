-- Bookings with a night in July 2025.
SELECT booking_id, client_id, room_id, check_in_date, check_out_date, total_price, status FROM bookings
WHERE check_in_date <= DATE '2025-07-31' AND check_out_date > DATE '2025-07-01'
