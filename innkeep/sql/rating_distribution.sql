-- Box-plot statistics of rating per star class.
WITH f AS (SELECT v.rating, h.stars FROM reviews v JOIN hotels h ON v.hotel_id = h.hotel_id WHERE h.stars IS NOT NULL),
     q AS (SELECT stars, count(*)::BIGINT AS n, quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS median,
                  quantile_cont(rating, 0.75) AS q3 FROM f GROUP BY stars),
     w AS (SELECT q.stars, q.n, q.q1, q.median, q.q3,
                  least(min(f.rating) FILTER (WHERE f.rating >= q.q1 - 1.5 * (q.q3 - q.q1)), q.q1)::DOUBLE AS whisker_low,
                  greatest(max(f.rating) FILTER (WHERE f.rating <= q.q3 + 1.5 * (q.q3 - q.q1)), q.q3)::DOUBLE AS whisker_high
           FROM q JOIN f ON f.stars = q.stars GROUP BY q.stars, q.n, q.q1, q.median, q.q3)
SELECT w.stars, w.n, w.q1, w.median, w.q3, w.whisker_low, w.whisker_high,
       coalesce((SELECT list(DISTINCT f.rating ORDER BY f.rating) FROM f WHERE f.stars = w.stars
                 AND (f.rating < w.whisker_low OR f.rating > w.whisker_high)), []::INTEGER[]) AS outliers
FROM w
