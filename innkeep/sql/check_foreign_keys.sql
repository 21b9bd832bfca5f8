-- Child rows whose reference names no parent.
SELECT 'rooms' AS table_name, room_id AS row_key, 'fk:rooms.hotel_id' AS rule FROM rooms
  WHERE hotel_id IS NOT NULL AND hotel_id NOT IN (SELECT hotel_id FROM hotels WHERE hotel_id IS NOT NULL)
UNION ALL SELECT 'bookings', booking_id, 'fk:bookings.client_id' FROM bookings
  WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM guests WHERE client_id IS NOT NULL)
UNION ALL SELECT 'bookings', booking_id, 'fk:bookings.room_id' FROM bookings
  WHERE room_id IS NOT NULL AND room_id NOT IN (SELECT room_id FROM rooms WHERE room_id IS NOT NULL)
UNION ALL SELECT 'payments', payment_id, 'fk:payments.booking_id' FROM payments
  WHERE booking_id IS NOT NULL AND booking_id NOT IN (SELECT booking_id FROM bookings WHERE booking_id IS NOT NULL)
UNION ALL SELECT 'reviews', review_id, 'fk:reviews.hotel_id' FROM reviews
  WHERE hotel_id IS NOT NULL AND hotel_id NOT IN (SELECT hotel_id FROM hotels WHERE hotel_id IS NOT NULL)
UNION ALL SELECT 'reviews', review_id, 'fk:reviews.client_id' FROM reviews
  WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM guests WHERE client_id IS NOT NULL)
UNION ALL SELECT 'hotel_services', service_id, 'fk:hotel_services.hotel_id' FROM hotel_services
  WHERE hotel_id IS NOT NULL AND hotel_id NOT IN (SELECT hotel_id FROM hotels WHERE hotel_id IS NOT NULL)
UNION ALL SELECT 'room_status_history', history_id, 'fk:room_status_history.room_id' FROM room_status_history
  WHERE room_id IS NOT NULL AND room_id NOT IN (SELECT room_id FROM rooms WHERE room_id IS NOT NULL)
