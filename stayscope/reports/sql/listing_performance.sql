SELECT h.city, id, h.price AS listed_price, count(listing_id) AS total_nights,
       count(*) FILTER (NOT available) AS booked_nights,
       100 * booked_nights / nullif(total_nights, 0) AS occupancy_rate_pct,
       round(coalesce(sum(n.price) FILTER (n.price > 0 AND NOT available), 0), 2) AS booked_revenue,
       rank() OVER (PARTITION BY h.city ORDER BY booked_revenue DESC) AS revenue_rank
FROM homes h LEFT JOIN nights n ON n.city = h.city AND listing_id = id
GROUP BY h.city, id, h.price
