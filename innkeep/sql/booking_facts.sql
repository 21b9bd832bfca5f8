-- Bookings with their hotel's stars and their room's type and price.
SELECT b.booking_id, b.client_id, b.room_id, b.check_in_date, b.check_out_date, b.total_price, b.status,
       h.stars, r.room_type, r.price AS room_price
FROM bookings b JOIN rooms r ON b.room_id = r.room_id JOIN hotels h ON r.hotel_id = h.hotel_id
