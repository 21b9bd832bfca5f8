-- Hotel or guest rows holding an email that another row of the table holds too.
SELECT 'hotels' AS table_name, hotel_id AS row_key, 'email_unique' AS rule FROM hotels
WHERE email IN (SELECT email FROM hotels WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
UNION ALL
SELECT 'guests', client_id, 'email_unique' FROM guests
WHERE email IN (SELECT email FROM guests WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
