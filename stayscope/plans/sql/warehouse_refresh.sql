WITH newest AS (
    SELECT city, source_ord, max(u.snapshot_date) AS snapshot_date
    FROM listing_updates u JOIN city_sources USING (city) GROUP BY city, source_ord
), sent AS (
    SELECT * FROM listing_updates JOIN newest USING (city, snapshot_date)
    QUALIFY id IS NULL OR update_id = max(update_id) OVER (PARTITION BY city, id)
), listings_now AS (
    SELECT * FROM priced WHERE city NOT IN (SELECT city FROM newest)
    UNION ALL BY NAME
    SELECT city, source_ord, update_id AS row_ord, id, host_id, as_text(name) AS name,
           as_room_type(room_type) AS room_type, as_text(property_type) AS property_type,
           as_number(bedrooms) AS bedrooms, as_number(bathrooms) AS bathrooms,
           as_text(neighbourhood_cleansed) AS neighbourhood, as_text(host_name) AS host_name,
           as_date(host_since) AS host_since, as_flag(host_is_superhost) AS is_superhost,
           as_percent(host_response_rate) AS host_response_rate
    FROM sent WHERE as_money(price) > 0
), nights_now AS (
    SELECT * FROM nights WHERE city NOT IN (SELECT city FROM newest)
    UNION ALL
    SELECT listing_id, date, available, price, city, source_ord FROM night_updates JOIN newest USING (city, snapshot_date)
    QUALIFY listing_id IS NULL OR date IS NULL OR update_id = max(update_id) OVER (PARTITION BY city, listing_id, date)
), stored AS (
    SELECT 'dim_listing' AS table_name, false AS is_new, * FROM dim_listing
    UNION ALL BY NAME SELECT 'dim_host' AS table_name, false AS is_new, * FROM dim_host
    UNION ALL BY NAME SELECT 'fact_availability' AS table_name, false AS is_new, * FROM fact_availability
    UNION ALL BY NAME
    SELECT 'dim_listing' AS table_name, true AS is_new,
           id, name, room_type, property_type, bedrooms, bathrooms, neighbourhood, host_id, city
    FROM listings_now QUALIFY id IS NULL OR source_ord = min(source_ord) OVER (PARTITION BY id)
    UNION ALL BY NAME
    SELECT 'dim_host' AS table_name, true AS is_new, host_id, host_name, host_since, is_superhost, host_response_rate, city
    FROM listings_now
    QUALIFY row_number() OVER (PARTITION BY host_id, if(host_id IS NULL, city, '') ORDER BY source_ord, row_ord) = 1
    UNION ALL BY NAME
    SELECT 'fact_availability' AS table_name, true AS is_new, listing_id, date, available, price, city
    FROM nights_now
    QUALIFY listing_id IS NULL OR date IS NULL OR source_ord = min(source_ord) OVER (PARTITION BY listing_id, date)
), copies AS (
    SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS was, count(*) FILTER (is_new) AS now
    FROM stored GROUP BY ALL
)
SELECT table_name, city, snapshot_date, dropped_listings,
       coalesce(sum(was), 0)::BIGINT AS rows_before, sum(greatest(was - now, 0))::BIGINT AS rows_removed,
       sum(greatest(now - was, 0))::BIGINT AS rows_added, coalesce(sum(now), 0)::BIGINT AS rows_after
FROM (SELECT unnest(['dim_listing', 'dim_host', 'fact_availability']) AS table_name, city FROM city_sources)
LEFT JOIN copies USING (table_name, city)
LEFT JOIN (
    SELECT city, snapshot_date, count(*) - count(*) FILTER (as_money(price) > 0) AS dropped_listings FROM sent GROUP BY ALL
) USING (city)
GROUP BY ALL
