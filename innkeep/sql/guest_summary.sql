-- Per guest: bookings, cancellations, amount paid on its bookings and reviews given.
SELECT g.client_id, g.first_name, g.last_name,
  (SELECT count(*) FROM bookings b WHERE b.client_id = g.client_id)::BIGINT AS bookings_count,
  (SELECT count(*) FROM bookings b WHERE b.client_id = g.client_id AND b.status = 'отменено')::BIGINT AS cancelled_count,
  coalesce((SELECT sum(p.amount) FROM payments p WHERE p.booking_id IN
            (SELECT b.booking_id FROM bookings b WHERE b.client_id = g.client_id)), 0)::BIGINT AS total_paid,
  (SELECT count(*) FROM reviews v WHERE v.client_id = g.client_id)::BIGINT AS reviews_count,
  (SELECT avg(v.rating) FROM reviews v WHERE v.client_id = g.client_id)::DOUBLE AS avg_rating_given
FROM guests g
