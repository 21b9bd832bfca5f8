-- Per distinct booking row: payments, amount paid and outstanding balance.
WITH b AS (SELECT DISTINCT * FROM bookings),
     p AS (SELECT booking_id, count(*) AS n, sum(amount) AS paid FROM payments GROUP BY booking_id)
SELECT b.booking_id, b.status, b.total_price, coalesce(p.n, 0)::BIGINT AS payments_count,
       coalesce(p.paid, 0)::BIGINT AS paid, (b.total_price - coalesce(p.paid, 0))::BIGINT AS balance
FROM b LEFT JOIN p ON p.booking_id = b.booking_id
