-- Status values outside the declared labels.
SELECT 'bookings' AS table_name, booking_id AS row_key, 'enum:status' AS rule FROM bookings
  WHERE status IS NOT NULL AND status NOT IN ('подтверждено', 'отменено', 'завершено')
UNION ALL SELECT 'room_status_history', history_id, 'enum:status' FROM room_status_history
  WHERE status IS NOT NULL AND status NOT IN ('свободен', 'занят')
