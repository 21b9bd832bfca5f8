-- Booking changes whose check-out is not after check-in, one per seq.
SELECT DISTINCT seq, booking_id, check_in_date, check_out_date FROM booking_changes
WHERE check_out_date <= check_in_date
