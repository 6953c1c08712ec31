SELECT is_superhost, count(DISTINCT id) AS listing_count, round(avg(price), 2) AS avg_price
FROM listing_nights JOIN dim_host USING (host_id)
GROUP BY is_superhost
