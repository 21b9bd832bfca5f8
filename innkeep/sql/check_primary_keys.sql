-- Repeated or missing primary keys in the eight tables.
WITH k AS (
  SELECT 'hotels' AS t, hotel_id AS k FROM hotels UNION ALL SELECT 'guests', client_id FROM guests
  UNION ALL SELECT 'rooms', room_id FROM rooms UNION ALL SELECT 'bookings', booking_id FROM bookings
  UNION ALL SELECT 'payments', payment_id FROM payments UNION ALL SELECT 'reviews', review_id FROM reviews
  UNION ALL SELECT 'hotel_services', service_id FROM hotel_services
  UNION ALL SELECT 'room_status_history', history_id FROM room_status_history
)
SELECT t AS table_name, k AS row_key, 'primary_key_repeated' AS rule FROM k WHERE k IS NOT NULL
GROUP BY t, k HAVING count(*) > 1
UNION ALL
SELECT t, k, 'primary_key_null' FROM k WHERE k IS NULL
