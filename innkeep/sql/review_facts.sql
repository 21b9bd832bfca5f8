-- Reviews with their hotel's stars and city.
SELECT v.rating, h.stars, h.city FROM reviews v JOIN hotels h ON v.hotel_id = h.hotel_id
