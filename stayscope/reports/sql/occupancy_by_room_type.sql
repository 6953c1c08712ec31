SELECT room_type, count(*) AS total_nights,
       round(100 * count(*) FILTER (NOT available) / total_nights, 2) AS occupancy_rate_pct
FROM listing_nights
GROUP BY room_type
ORDER BY occupancy_rate_pct DESC, room_type NULLS LAST
