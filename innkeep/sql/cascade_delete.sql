-- Rows removed when every hotel without stars is deleted with its dependants, unless booked.
WITH gone AS (SELECT hotel_id FROM hotels h WHERE stars IS NULL AND NOT EXISTS (
                SELECT 1 FROM rooms r JOIN bookings b ON b.room_id = r.room_id WHERE r.hotel_id = h.hotel_id)),
     gone_rooms AS (SELECT room_id FROM rooms WHERE hotel_id IN (SELECT hotel_id FROM gone))
SELECT 'hotels' AS table_name, hotel_id AS row_key FROM gone
UNION ALL SELECT 'rooms', room_id FROM gone_rooms
UNION ALL SELECT 'reviews', review_id FROM reviews WHERE hotel_id IN (SELECT hotel_id FROM gone)
UNION ALL SELECT 'hotel_services', service_id FROM hotel_services WHERE hotel_id IN (SELECT hotel_id FROM gone)
UNION ALL SELECT 'room_status_history', history_id FROM room_status_history WHERE room_id IN (SELECT room_id FROM gone_rooms)
