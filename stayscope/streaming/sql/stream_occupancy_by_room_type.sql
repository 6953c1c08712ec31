WITH states AS (
    SELECT city, listing_id AS id, available FROM night_updates WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city, listing_id, date ORDER BY scraped_at DESC, update_id DESC) = 1
)
SELECT city, room_type, count(*) AS total_nights, count(*) FILTER (NOT available) AS booked_nights,
       100 * booked_nights / total_nights AS occupancy_rate_pct
FROM states JOIN homes USING (city, id)
GROUP BY city, room_type
