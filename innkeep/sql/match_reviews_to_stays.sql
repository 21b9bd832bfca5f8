-- For each review the guest's last stay in the hotel that had begun by then.
WITH stays AS (SELECT DISTINCT b.client_id, r.hotel_id, b.booking_id, b.check_in_date, b.check_out_date
               FROM bookings b JOIN rooms r USING (room_id)
               WHERE b.status <> 'отменено' AND b.check_out_date > b.check_in_date)
SELECT v.review_id, v.hotel_id, v.rating, s.booking_id, (v.date - s.check_out_date)::INT AS days_after
FROM reviews v LEFT JOIN stays s ON s.client_id = v.client_id AND s.hotel_id = v.hotel_id AND s.check_in_date <= v.date
QUALIFY row_number() OVER (PARTITION BY v.review_id ORDER BY s.check_in_date DESC NULLS LAST, s.check_out_date DESC, s.booking_id DESC) = 1
