SELECT (3 - grouping(city) - grouping(month) - grouping(room_type))::INT AS level, city, month, room_type,
       count(DISTINCT id) AS listing_count, count(*) AS total_nights,
       count(*) FILTER (NOT available) AS booked_nights,
       100 * booked_nights / total_nights AS occupancy_rate_pct,
       avg(price) FILTER (price > 0) AS avg_price,
       coalesce(sum(price) FILTER (price > 0 AND NOT available), 0) AS booked_revenue
FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM listing_nights)
GROUP BY ROLLUP (city, month, room_type)
HAVING count(*) > 0
