-- Guests whose payments total more than three times the mean single payment.
WITH totals AS (
  SELECT g.client_id, g.first_name, g.last_name, sum(p.amount)::BIGINT AS total_spent
  FROM payments p JOIN bookings b ON p.booking_id = b.booking_id JOIN guests g ON b.client_id = g.client_id
  GROUP BY g.client_id, g.first_name, g.last_name
), overall AS (SELECT sum(amount)::HUGEINT AS s, count(*)::HUGEINT AS c FROM payments)
SELECT first_name, last_name, total_spent FROM totals, overall
WHERE total_spent::HUGEINT * overall.c > 3 * overall.s
ORDER BY total_spent DESC
