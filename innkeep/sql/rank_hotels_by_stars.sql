-- Hotels ranked within their star class by mean rating, unreviewed hotels first.
WITH s AS (
  SELECT h.hotel_id, h.name, h.stars, sum(v.rating)::HUGEINT AS rs, count(v.review_id)::HUGEINT AS rc
  FROM hotels h LEFT JOIN reviews v ON v.hotel_id = h.hotel_id
  GROUP BY h.hotel_id, h.name, h.stars
)
SELECT name AS hotel_name, stars,
       CASE WHEN rc > 0 THEN sign(rs) * ((200 * abs(rs) + rc) // (2 * rc))::DOUBLE / 100 END AS avg_rating,
       rank() OVER (PARTITION BY stars ORDER BY CASE WHEN rc > 0 THEN rs::DOUBLE / rc END DESC NULLS FIRST)::BIGINT
         AS rank_in_category
FROM s
ORDER BY stars NULLS LAST, avg_rating DESC NULLS FIRST
