WITH listings AS (
    SELECT * FROM priced SEMI JOIN loadable_cities USING (city)
), counted AS (
    SELECT city, 'raw' AS kind FROM raw_listings
    UNION ALL
    SELECT city, 'enriched' FROM listings
    UNION ALL
    SELECT city, 'listing' FROM listings QUALIFY id IS NULL OR source_ord = min(source_ord) OVER (PARTITION BY id)
    UNION ALL
    SELECT arg_min(city, (source_ord, row_ord)), 'host' FROM listings
    GROUP BY host_id, CASE WHEN host_id IS NULL THEN city END
    UNION ALL
    SELECT city, 'neighbourhood' FROM dim_neighbourhood SEMI JOIN loadable_cities USING (city)
    UNION ALL
    SELECT city, 'night' FROM nights SEMI JOIN loadable_cities USING (city)
    QUALIFY listing_id IS NULL OR date IS NULL OR source_ord = min(source_ord) OVER (PARTITION BY listing_id, date)
)
SELECT city, CASE WHEN city IN (SELECT city FROM loadable_cities) THEN 'success' ELSE 'failed' END AS status,
       count(*) FILTER (kind = 'raw') AS raw_rows,
       count(*) FILTER (kind = 'enriched') AS enriched_rows,
       count(*) FILTER (kind = 'listing') AS listing_rows,
       count(*) FILTER (kind = 'host') AS host_rows,
       count(*) FILTER (kind = 'neighbourhood') AS neighbourhood_rows,
       count(*) FILTER (kind = 'night') AS night_rows
FROM city_sources LEFT JOIN counted USING (city)
GROUP BY city
