SELECT h.city,
       CASE WHEN days IS NULL THEN 'none' WHEN days < 0 THEN 'future' WHEN days <= 180 THEN 'recent'
            WHEN days <= 365 THEN 'year' ELSE 'older' END AS age_band,
       count(DISTINCT id) AS listing_count, count(listing_id) AS total_nights,
       100 * count(*) FILTER (NOT available) / nullif(total_nights, 0) AS occupancy_rate_pct
FROM (SELECT *, DATE '2026-06-20' - last_review AS days FROM homes) h
LEFT JOIN nights n ON n.city = h.city AND listing_id = id
GROUP BY h.city, age_band
