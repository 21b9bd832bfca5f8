-- Every booking of a known guest with the guest's name and email.
SELECT b.booking_id, g.first_name || ' ' || g.last_name AS client_name, g.email AS client_email,
       b.check_in_date, b.check_out_date, b.total_price, b.status
FROM bookings b JOIN guests g ON b.client_id = g.client_id
