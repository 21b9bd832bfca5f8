-- Rooms for two guests free from 2025-08-01 to 2025-08-08.
SELECT r.room_id, r.hotel_id, h.name AS hotel_name, h.city, r.room_type, r.price
FROM rooms r JOIN hotels h ON r.hotel_id = h.hotel_id
WHERE r.capacity >= 2 AND NOT EXISTS (
  SELECT 1 FROM bookings b WHERE b.room_id = r.room_id AND b.status IS NOT NULL AND b.status <> 'отменено'
    AND b.check_in_date < DATE '2025-08-08' AND b.check_out_date > DATE '2025-08-01')
ORDER BY r.price, r.room_id
