WITH findings AS (
    SELECT city, 'night' AS kind FROM fact_availability
    UNION ALL
    SELECT city, CASE WHEN listing_id IS NULL THEN 'null id'
                      WHEN listing_id IN (SELECT id FROM raw_listings) THEN 'dropped' ELSE 'unknown' END
    FROM fact_availability ANTI JOIN dim_listing ON listing_id = id
    UNION ALL
    SELECT city, 'no nights' FROM dim_listing ANTI JOIN fact_availability ON listing_id = id
    UNION ALL
    SELECT city, 'no area' FROM dim_listing ANTI JOIN dim_neighbourhood USING (city, neighbourhood)
    UNION ALL
    SELECT city, 'unused' FROM dim_neighbourhood ANTI JOIN dim_listing USING (city, neighbourhood)
)
SELECT city, count(*) FILTER (kind = 'night') AS night_rows,
       count(*) FILTER (kind = 'null id') AS null_id_nights,
       count(*) FILTER (kind = 'dropped') AS dropped_listing_nights,
       count(*) FILTER (kind = 'unknown') AS unknown_listing_nights,
       count(*) FILTER (kind = 'no nights') AS listings_without_nights,
       count(*) FILTER (kind = 'no area') AS listings_without_neighbourhood,
       count(*) FILTER (kind = 'unused') AS unused_neighbourhoods
FROM city_sources LEFT JOIN findings USING (city)
GROUP BY city
