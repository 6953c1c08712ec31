WITH owned AS (
    SELECT host_id, count(DISTINCT id) AS listing_count, count(DISTINCT city) AS city_count,
           count(DISTINCT id) FILTER (room_type = 'Entire home') AS entire_home_count
    FROM dim_listing WHERE id IS NOT NULL GROUP BY host_id
), sold AS (
    SELECT host_id, count(*) AS total_nights, count(*) FILTER (NOT available) AS booked_nights,
           sum(price) FILTER (price > 0 AND NOT available) AS booked_revenue
    FROM (SELECT DISTINCT host_id, id FROM dim_listing) JOIN fact_availability ON listing_id = id
    GROUP BY host_id
)
SELECT host_id, host_name, coalesce(listing_count, 0) AS listing_count,
       coalesce(entire_home_count, 0) AS entire_home_count, coalesce(city_count, 0) AS city_count,
       coalesce(total_nights, 0) AS total_nights, coalesce(booked_nights, 0) AS booked_nights,
       coalesce(booked_revenue, 0) AS booked_revenue
FROM dim_host LEFT JOIN owned USING (host_id) LEFT JOIN sold USING (host_id)
WHERE host_id IS NOT NULL
