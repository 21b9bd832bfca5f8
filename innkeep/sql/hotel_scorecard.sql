-- One row per hotel with rooms, rating, bookings, cancellations and stay length.
WITH rm AS (SELECT hotel_id, count(*)::HUGEINT AS rooms_count FROM rooms GROUP BY hotel_id),
     rv AS (SELECT hotel_id, sum(rating)::HUGEINT AS rs, count(*)::HUGEINT AS rc FROM reviews GROUP BY hotel_id),
     bk AS (SELECT r.hotel_id, count(*)::HUGEINT AS n, count(*) FILTER (WHERE b.status = 'отменено')::HUGEINT AS c,
                   sum(b.check_out_date - b.check_in_date)::HUGEINT AS d
            FROM bookings b JOIN rooms r ON b.room_id = r.room_id GROUP BY r.hotel_id)
SELECT h.hotel_id, h.name AS hotel_name, h.stars, h.city,
       coalesce(rm.rooms_count, 0)::BIGINT AS rooms_count, coalesce(rv.rc, 0)::BIGINT AS review_count,
       CASE WHEN rv.rc > 0 THEN sign(rv.rs) * ((20 * abs(rv.rs) + rv.rc) // (2 * rv.rc))::DOUBLE / 10 END AS avg_rating,
       coalesce(bk.n, 0)::BIGINT AS bookings_count, coalesce(bk.c, 0)::BIGINT AS cancelled_count,
       CASE WHEN bk.n > 0 THEN ((20000 * bk.c + bk.n) // (2 * bk.n))::DOUBLE / 100 END AS cancellation_rate,
       CASE WHEN bk.n > 0 THEN sign(bk.d) * ((200 * abs(bk.d) + bk.n) // (2 * bk.n))::DOUBLE / 100 END AS avg_stay_nights
FROM hotels h LEFT JOIN rm ON rm.hotel_id = h.hotel_id LEFT JOIN rv ON rv.hotel_id = h.hotel_id
LEFT JOIN bk ON bk.hotel_id = h.hotel_id
