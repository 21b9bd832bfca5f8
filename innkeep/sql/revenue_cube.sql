-- Payments by city, stars, room type and month, with every subtotal.
WITH booked AS (SELECT DISTINCT booking_id, room_id FROM bookings),
     entries AS (SELECT p.booking_id, p.amount, lower(trim(h.city, ' ')) AS city, h.stars,
                        lower(trim(r.room_type, ' ')) AS room_type, date_trunc('month', p.date)::DATE AS month
                 FROM payments p JOIN booked b USING (booking_id) JOIN rooms r USING (room_id)
                 LEFT JOIN hotels h ON h.hotel_id = r.hotel_id)
SELECT grouping(city) = 1, grouping(stars) = 1, grouping(room_type) = 1, grouping(month) = 1, city, stars, room_type, month,
       sum(amount)::BIGINT AS revenue, count(*) AS payments_count, count(DISTINCT booking_id) AS bookings_count
FROM entries GROUP BY CUBE (city, stars, room_type, month)
