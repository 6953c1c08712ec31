SELECT city, id, price, bedrooms, last_review, room_type IS NOT NULL AS is_valid,
       round_even(price / CASE bedrooms WHEN 0 THEN 1 ELSE bedrooms END * 100, 0) / 100 AS price_per_bedroom,
       (DATE '2026-06-20' - last_review)::INT AS days_since_last_review
FROM priced SEMI JOIN city_sources USING (city)
