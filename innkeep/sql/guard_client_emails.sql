-- Guest changes taking an email of a different stored guest.
SELECT DISTINCT c.seq, c.client_id, c.email FROM guest_changes c
WHERE c.email IS NOT NULL AND EXISTS (SELECT 1 FROM guests g WHERE g.email = c.email AND g.client_id <> c.client_id)
