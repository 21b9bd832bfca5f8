-- The three busiest check-in months with their mean booking price.
SELECT strftime(check_in_date, '%Y-%m') AS month, count(*)::BIGINT AS bookings_count,
       sign(sum(total_price)) * ((200 * abs(sum(total_price)::HUGEINT) + count(*)) // (2 * count(*)))::DOUBLE / 100
         AS avg_booking_price
FROM bookings GROUP BY 1 ORDER BY bookings_count DESC, month LIMIT 3
