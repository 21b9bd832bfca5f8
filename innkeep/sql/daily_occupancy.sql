-- Rooms occupied per hotel and night by blocking bookings, and the occupancy rate.
WITH nights AS (
  SELECT DISTINCT r.hotel_id, b.room_id, unnest(generate_series(b.check_in_date, b.check_out_date - 1, INTERVAL 1 DAY))::DATE AS night
  FROM bookings b JOIN rooms r ON b.room_id = r.room_id
  WHERE b.status IS NOT NULL AND b.status <> 'отменено' AND b.check_out_date > b.check_in_date
), totals AS (SELECT hotel_id, count(*) AS n FROM rooms GROUP BY hotel_id)
SELECT n.hotel_id, n.night, count(*)::BIGINT AS occupied_rooms, t.n::BIGINT AS rooms_total,
       count(*)::DOUBLE / t.n AS occupancy
FROM nights n JOIN totals t ON n.hotel_id = t.hotel_id
GROUP BY n.hotel_id, n.night, t.n
