-- NULLs in the required non-key columns.
SELECT 'hotels' AS table_name, hotel_id AS row_key, 'not_null:name' AS rule FROM hotels WHERE name IS NULL
UNION ALL SELECT 'hotels', hotel_id, 'not_null:city' FROM hotels WHERE city IS NULL
UNION ALL SELECT 'hotels', hotel_id, 'not_null:email' FROM hotels WHERE email IS NULL
UNION ALL SELECT 'guests', client_id, 'not_null:first_name' FROM guests WHERE first_name IS NULL
UNION ALL SELECT 'guests', client_id, 'not_null:last_name' FROM guests WHERE last_name IS NULL
UNION ALL SELECT 'guests', client_id, 'not_null:email' FROM guests WHERE email IS NULL
UNION ALL SELECT 'rooms', room_id, 'not_null:hotel_id' FROM rooms WHERE hotel_id IS NULL
UNION ALL SELECT 'rooms', room_id, 'not_null:price' FROM rooms WHERE price IS NULL
UNION ALL SELECT 'rooms', room_id, 'not_null:capacity' FROM rooms WHERE capacity IS NULL
UNION ALL SELECT 'bookings', booking_id, 'not_null:client_id' FROM bookings WHERE client_id IS NULL
UNION ALL SELECT 'bookings', booking_id, 'not_null:room_id' FROM bookings WHERE room_id IS NULL
UNION ALL SELECT 'bookings', booking_id, 'not_null:check_in_date' FROM bookings WHERE check_in_date IS NULL
UNION ALL SELECT 'bookings', booking_id, 'not_null:check_out_date' FROM bookings WHERE check_out_date IS NULL
UNION ALL SELECT 'bookings', booking_id, 'not_null:total_price' FROM bookings WHERE total_price IS NULL
UNION ALL SELECT 'payments', payment_id, 'not_null:booking_id' FROM payments WHERE booking_id IS NULL
UNION ALL SELECT 'payments', payment_id, 'not_null:amount' FROM payments WHERE amount IS NULL
UNION ALL SELECT 'reviews', review_id, 'not_null:hotel_id' FROM reviews WHERE hotel_id IS NULL
UNION ALL SELECT 'reviews', review_id, 'not_null:client_id' FROM reviews WHERE client_id IS NULL
UNION ALL SELECT 'reviews', review_id, 'not_null:rating' FROM reviews WHERE rating IS NULL
UNION ALL SELECT 'hotel_services', service_id, 'not_null:hotel_id' FROM hotel_services WHERE hotel_id IS NULL
UNION ALL SELECT 'hotel_services', service_id, 'not_null:name' FROM hotel_services WHERE name IS NULL
UNION ALL SELECT 'hotel_services', service_id, 'not_null:price' FROM hotel_services WHERE price IS NULL
UNION ALL SELECT 'room_status_history', history_id, 'not_null:room_id' FROM room_status_history WHERE room_id IS NULL
UNION ALL SELECT 'room_status_history', history_id, 'not_null:valid_from' FROM room_status_history WHERE valid_from IS NULL
