-- Rows breaking the per-row value rules; a NULL test passes.
SELECT 'hotels' AS table_name, hotel_id AS row_key, 'stars_range' AS rule FROM hotels WHERE NOT coalesce(stars BETWEEN 1 AND 5, true)
UNION ALL SELECT 'reviews', review_id, 'rating_range' FROM reviews WHERE NOT coalesce(rating BETWEEN 1 AND 5, true)
UNION ALL SELECT 'rooms', room_id, 'room_price_positive' FROM rooms WHERE NOT coalesce(price > 0, true)
UNION ALL SELECT 'rooms', room_id, 'capacity_positive' FROM rooms WHERE NOT coalesce(capacity > 0, true)
UNION ALL SELECT 'bookings', booking_id, 'total_price_positive' FROM bookings WHERE NOT coalesce(total_price > 0, true)
UNION ALL SELECT 'payments', payment_id, 'amount_positive' FROM payments WHERE NOT coalesce(amount > 0, true)
UNION ALL SELECT 'bookings', booking_id, 'stay_dates' FROM bookings WHERE NOT coalesce(check_out_date > check_in_date, true)
UNION ALL SELECT 'room_status_history', history_id, 'validity_interval' FROM room_status_history
  WHERE NOT coalesce(valid_to IS NULL OR valid_to > valid_from, true)
