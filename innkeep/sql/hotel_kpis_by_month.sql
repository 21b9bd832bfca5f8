-- Occupancy, average daily rate and revenue per available room-night per hotel and month.
WITH stays AS (SELECT DISTINCT booking_id, room_id, check_in_date, check_out_date, total_price FROM bookings
               WHERE status IS NOT NULL AND status <> 'отменено' AND check_out_date > check_in_date),
     nights AS (SELECT room_id, unnest(generate_series(check_in_date, check_out_date - 1, INTERVAL 1 DAY))::DATE AS night,
                       total_price, check_out_date - check_in_date AS length FROM stays),
     rn AS (SELECT r.hotel_id, n.room_id, n.night, sum(total_price // length) AS whole,
                   sum((total_price % length)::DOUBLE / length) AS rest, count(*) AS stays
            FROM nights n JOIN (SELECT DISTINCT room_id, hotel_id FROM rooms) r ON n.room_id = r.room_id
            GROUP BY r.hotel_id, n.room_id, n.night),
     m AS (SELECT hotel_id, date_trunc('month', night)::DATE AS month, count(*) AS occ, sum(stays) AS sn,
                  sum(whole) + sum(rest) AS revenue FROM rn GROUP BY 1, 2),
     t AS (SELECT hotel_id, count(*) AS rooms FROM rooms GROUP BY hotel_id)
SELECT m.hotel_id, m.month, m.occ::BIGINT AS occupied_nights,
       (t.rooms * day(last_day(m.month)))::BIGINT AS available_nights,
       m.occ::DOUBLE / (t.rooms * day(last_day(m.month))) AS occupancy, m.revenue,
       m.revenue / m.sn AS adr, m.revenue / (t.rooms * day(last_day(m.month))) AS revpar
FROM m JOIN t ON m.hotel_id = t.hotel_id
