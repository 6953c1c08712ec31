SELECT h.city, h.id, number_of_reviews AS claimed_count, last_review AS claimed_last,
       count(DISTINCT r.id) AS found_count, max(as_date(r.date)) AS found_last,
       coalesce(claimed_count = found_count, false) AND claimed_last IS NOT DISTINCT FROM found_last AS agrees
FROM homes h LEFT JOIN raw_reviews r ON r.city = h.city AND r.listing_id = h.id AND r.id IS NOT NULL
GROUP BY h.city, h.id, number_of_reviews, last_review
