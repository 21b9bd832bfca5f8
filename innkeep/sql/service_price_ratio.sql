-- Mean service price against mean room price per hotel.
WITH sv AS (SELECT hotel_id, sum(price)::HUGEINT AS ss, count(*)::HUGEINT AS sn FROM hotel_services GROUP BY hotel_id),
     rm AS (SELECT hotel_id, sum(price)::HUGEINT AS rs, count(*)::HUGEINT AS rn FROM rooms GROUP BY hotel_id)
SELECT h.name AS hotel_name, ss::DOUBLE / sn AS avg_service_price, rs::DOUBLE / rn AS avg_room_price,
       CASE WHEN rs <> 0 THEN sign(ss * rn) * sign(sn * rs)
            * ((200 * abs(ss * rn) + abs(sn * rs)) // (2 * abs(sn * rs)))::DOUBLE / 100 END
         AS service_to_room_price_ratio
FROM hotels h JOIN sv ON sv.hotel_id = h.hotel_id JOIN rm ON rm.hotel_id = h.hotel_id
WHERE ss > 0
ORDER BY service_to_room_price_ratio DESC
