SELECT city, id, name, description, price, last_review, host_since, room_type,
       coalesce(reviews_per_month, 0) AS reviews_per_month, room_type IS NOT NULL AS is_valid
FROM priced SEMI JOIN city_sources USING (city)
