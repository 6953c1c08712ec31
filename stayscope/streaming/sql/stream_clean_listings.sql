SELECT update_id, city, id, price, as_date(last_review) AS last_review, as_date(host_since) AS host_since,
       room_type, coalesce(as_number(reviews_per_month), 0) AS reviews_per_month,
       room_type IS NOT NULL AS is_valid,
       round_even(price / CASE size WHEN 0 THEN 1 ELSE size END * 100, 0) / 100 AS price_per_bedroom,
       (DATE '2026-06-20' - as_date(last_review))::INT AS days_since_last_review
FROM (SELECT *, as_number(bedrooms) AS size FROM offer_updates)
WHERE price > 0
