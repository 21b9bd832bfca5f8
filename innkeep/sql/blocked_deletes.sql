-- Rows whose delete would fail, with the blocking table.
SELECT DISTINCT 'rooms' AS table_name, r.room_id AS row_key, 'bookings' AS blocking_table
FROM rooms r WHERE EXISTS (SELECT 1 FROM bookings b WHERE b.room_id = r.room_id)
UNION ALL
SELECT DISTINCT 'guests', g.client_id, 'bookings' FROM guests g WHERE EXISTS (SELECT 1 FROM bookings b WHERE b.client_id = g.client_id)
UNION ALL
SELECT DISTINCT 'guests', g.client_id, 'reviews' FROM guests g WHERE EXISTS (SELECT 1 FROM reviews v WHERE v.client_id = g.client_id)
UNION ALL
SELECT DISTINCT 'hotels', h.hotel_id, 'bookings' FROM hotels h
WHERE EXISTS (SELECT 1 FROM rooms r JOIN bookings b ON b.room_id = r.room_id WHERE r.hotel_id = h.hotel_id)
