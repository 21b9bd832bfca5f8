-- Every hotel with its mean rating to one place and its review count.
WITH s AS (SELECT h.hotel_id, h.name, h.stars, sum(v.rating)::HUGEINT AS rs, count(v.review_id)::HUGEINT AS rc
           FROM hotels h LEFT JOIN reviews v ON v.hotel_id = h.hotel_id GROUP BY h.hotel_id, h.name, h.stars)
SELECT hotel_id, name AS hotel_name, stars,
       CASE WHEN rc > 0 THEN sign(rs) * ((20 * abs(rs) + rc) // (2 * rc))::DOUBLE / 10 END AS avg_rating,
       rc::BIGINT AS review_count
FROM s
