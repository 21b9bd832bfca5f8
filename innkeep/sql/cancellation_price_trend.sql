-- Least-squares line of cancellation against nightly room price.
WITH f AS (SELECT r.price::DOUBLE AS x, CASE WHEN b.status = 'отменено' THEN 1.0 ELSE 0.0 END AS y
           FROM bookings b JOIN rooms r ON b.room_id = r.room_id JOIN hotels h ON r.hotel_id = h.hotel_id)
SELECT count(*)::BIGINT AS n, regr_slope(y, x) AS slope,
       coalesce(regr_intercept(y, x), avg(y)) AS intercept, corr(x, y) AS r
FROM f
