-- Mean stay length and booking count per booked hotel.
WITH s AS (
  SELECT h.hotel_id, h.name, sum(b.check_out_date - b.check_in_date)::HUGEINT AS d, count(*)::HUGEINT AS n
  FROM bookings b JOIN rooms r ON b.room_id = r.room_id JOIN hotels h ON r.hotel_id = h.hotel_id
  GROUP BY h.hotel_id, h.name
)
SELECT name AS hotel_name, sign(d) * ((200 * abs(d) + n) // (2 * n))::DOUBLE / 100 AS avg_booking_period,
       n::BIGINT AS total_bookings
FROM s ORDER BY avg_booking_period DESC
