-- Payments received per hotel and month of the payment date.
WITH owners AS (SELECT DISTINCT b.booking_id, r.hotel_id FROM bookings b JOIN rooms r ON b.room_id = r.room_id)
SELECT o.hotel_id, date_trunc('month', p.date)::DATE AS month, sum(p.amount)::BIGINT AS revenue,
       count(*)::BIGINT AS payments_count
FROM payments p JOIN owners o ON p.booking_id = o.booking_id
WHERE p.date IS NOT NULL GROUP BY 1, 2
