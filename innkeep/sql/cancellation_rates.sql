-- Percentage of cancelled bookings per booked hotel.
WITH s AS (
  SELECT h.hotel_id, h.name, count(*) FILTER (WHERE b.status = 'отменено')::HUGEINT AS c, count(*)::HUGEINT AS n
  FROM bookings b JOIN rooms r ON b.room_id = r.room_id JOIN hotels h ON r.hotel_id = h.hotel_id
  GROUP BY h.hotel_id, h.name
)
SELECT name AS hotel_name, c::BIGINT AS cancelled_bookings, n::BIGINT AS total_bookings,
       ((20000 * c + n) // (2 * n))::DOUBLE / 100 AS cancellation_rate
FROM s ORDER BY cancellation_rate DESC
