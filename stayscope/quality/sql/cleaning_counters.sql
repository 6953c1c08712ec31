SELECT s.city, count(r.row_ord) AS input_rows, count(r.row_ord) - count(p.row_ord) AS dropped_rows,
       count(p.row_ord) AS kept_rows, count(p.row_ord) - count(p.room_type) AS unknown_room_types,
       count(p.row_ord) - count(p.reviews_per_month) AS filled_review_rates
FROM city_sources s LEFT JOIN raw_listings r ON r.city = s.city LEFT JOIN priced p ON p.row_ord = r.row_ord
GROUP BY s.city
