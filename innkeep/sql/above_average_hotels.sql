-- Hotels rated above the mean of all reviews.
WITH s AS (SELECT h.hotel_id, h.name, sum(v.rating)::HUGEINT AS rs, count(*)::HUGEINT AS rc
           FROM hotels h JOIN reviews v ON v.hotel_id = h.hotel_id GROUP BY h.hotel_id, h.name),
     o AS (SELECT sum(rating)::HUGEINT AS s, count(*)::HUGEINT AS c FROM reviews)
SELECT name AS hotel_name, sign(rs) * ((200 * abs(rs) + rc) // (2 * rc))::DOUBLE / 100 AS avg_rating
FROM s, o WHERE rs * o.c > o.s * rc
ORDER BY avg_rating DESC
