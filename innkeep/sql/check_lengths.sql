-- Text longer than 200 characters once trailing spaces are removed.
SELECT 'hotels' AS table_name, hotel_id AS row_key, 'length:name' AS rule FROM hotels WHERE length(rtrim(name, ' ')) > 200
UNION ALL SELECT 'hotels', hotel_id, 'length:city' FROM hotels WHERE length(rtrim(city, ' ')) > 200
UNION ALL SELECT 'hotels', hotel_id, 'length:email' FROM hotels WHERE length(rtrim(email, ' ')) > 200
UNION ALL SELECT 'guests', client_id, 'length:first_name' FROM guests WHERE length(rtrim(first_name, ' ')) > 200
UNION ALL SELECT 'guests', client_id, 'length:last_name' FROM guests WHERE length(rtrim(last_name, ' ')) > 200
UNION ALL SELECT 'guests', client_id, 'length:email' FROM guests WHERE length(rtrim(email, ' ')) > 200
UNION ALL SELECT 'rooms', room_id, 'length:room_type' FROM rooms WHERE length(rtrim(room_type, ' ')) > 200
UNION ALL SELECT 'hotel_services', service_id, 'length:name' FROM hotel_services WHERE length(rtrim(name, ' ')) > 200
