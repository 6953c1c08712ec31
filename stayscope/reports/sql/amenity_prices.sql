WITH kept AS (
    SELECT city, price, document ->> '$[*]' AS names
    FROM (SELECT *, CASE WHEN json_valid(amenities) THEN amenities END::JSON AS document FROM homes)
    WHERE json_type(document) = 'ARRAY' AND list_has_all(['VARCHAR', 'NULL'], json_type(document, '$[*]'))
), offered AS (
    SELECT DISTINCT city, unnest(names) AS amenity FROM kept
)
SELECT city, amenity, count(*) FILTER (list_contains(names, amenity)) AS listing_count,
       100 * listing_count / count(*) AS share_pct,
       avg(price) FILTER (list_contains(names, amenity)) AS avg_price_with,
       avg(price) FILTER (NOT list_contains(names, amenity)) AS avg_price_without
FROM offered JOIN kept USING (city)
WHERE amenity IS NOT NULL
GROUP BY city, amenity
